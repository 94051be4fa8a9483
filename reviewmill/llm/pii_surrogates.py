"""Pseudonymise PII with keyed, format-preserving surrogates.

Mentions are normalised to a canonical value, and each value maps to one surrogate across the corpus, which
preserves referential integrity. Surrogates are generated from a keyed hash, replacing digits with digits, and
vowels and consonants with vowels and consonants of the same script. Generation is retried on a collision with
a real value in the corpus or another entity's surrogate. Everything runs inside the JVM.
"""

import hmac
import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from reviewmill.functions.barrier import pushdown_barrier
from reviewmill.llm.documents import select_texts
from reviewmill.llm.expressions import let, prefix_sums
from reviewmill.llm.pii_entities import (
    GIVEN_NAMES,
    INITIALS,
    split_mentions,
    has_entities,
    classify_mention,
)
from reviewmill.scale.joins import auto_salted_join
from reviewmill.scale.scratch import ScratchDir

_LATIN_CONSONANTS = "bcdfghjklmnprstvwz"
# Replacement alphabet for each character class; the first match applies. Unlisted scripts fall back to Latin.
ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouyàáâãäåèéêëìíîïòóôõöøùúûüý]": "aeiou",
    r"\p{IsLatin}": _LATIN_CONSONANTS,
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
    "[աեէըիոօ]": "աեիո",
    r"\p{IsArmenian}": "բգդզթլխկհմնպսվտր",
    "[აეიოუ]": "აეიოუ",
    r"\p{IsGeorgian}": "ბგდვზთკლმნპრსტ",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsDevanagari}": "कखगचजटतदनपबमयरलवसह",
    r"\p{IsThai}": "กขคงจชดตทนบปพมยรลวสห",
    r"\p{IsHiragana}": "あいうえおかきくけこさしたちなのはまみやゆよりわ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシタチナノハマミヤユヨリワ",
    r"\p{IsHangul}": "강경김도민박서성수연영우윤은이재정준지최하현호",
    r"\p{IsHan}": "中井健光和大安山川平文明春本李村林森海清王田石美花英金高",
    r"\p{L}": _LATIN_CONSONANTS,
}
# Suffixes that mark gender in Slavic, Greek or Romance names. Surrogates preserve them.
GENDERED_ENDINGS = (
    "ова|ева|ина|ская|ов|ев|ин|ский|ova|ová|eva|ska|ov|ev|ski|ος|ου|ης|ας|η|α|а|я|a|o"
)
# Phone numbers are identified by their trailing digits, so they match with or without a country code.
PHONE_DIGITS = 9
# After this many collisions the format is considered exhausted, and each retry generates a longer surrogate.
MAX_FORMAT_PRESERVING_ATTEMPTS = 16

_NUMBER_KINDS = ("card", "national_id", "phone")


def replace_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Return each row's doc_id, pseudonymised ``text`` and ``entities`` as (kind, start, end) spans in that text.

    Replaces email and IPv4 addresses, card, phone and social security numbers, and names. Preserves letter case,
    separators, top-level domains, and a card's first digit and check digit validity. Known given names are
    permuted within their script and gender, and initials among themselves. The output is deterministic for a
    given secret and corpus.

    Null texts become empty strings, and texts without PII pass through unchanged with no shuffle. Texts are
    never truncated. Duplicate rows and null ids get no special handling; empty input returns no rows. The shared
    scratch directory holds the original data until the application ends, and query plans expose a key derived
    from the secret, so treat both as being as sensitive as the input.
    """
    scratch = ScratchDir(docs.sparkSession)
    texts = select_texts(docs)
    pii_docs = texts.filter(has_entities(col("text"))).select(
        "doc_id", inline(array(split_mentions(col("text"))))
    )
    pii_docs = scratch.keep(
        pii_docs.withColumn("row_no", monotonically_increasing_id())
    )

    mentions = pii_docs.select(
        "row_no", posexplode("mentions").alias("place", "mention")
    )
    mentions = scratch.keep(
        mentions.withColumn("kind", classify_mention(col("mention"))).withColumn(
            "value", _normalise_mention()
        )
    )
    entities = (
        mentions.filter(~col("kind").isin("title", "given_name"))
        .select("kind", "value")
        .distinct()
    )
    resolved = auto_salted_join(
        mentions,
        assign_surrogates(entities, secret),
        ["kind", "value"],
        ["row_no"],
        "left",
    )

    replacement = struct("place", "kind", _format_surrogate(secret).alias("text"))
    row_replacements = resolved.groupBy("row_no").agg(
        sort_array(collect_list(replacement)).alias("replacements")
    )
    rewritten = (
        pii_docs.drop("mentions")
        .join(row_replacements, "row_no")
        .select("doc_id", *_reassemble_text())
    )
    empty_entities = array().cast(rewritten.schema["entities"].dataType)
    return rewritten.unionByName(
        texts.filter(~has_entities(col("text"))).withColumn("entities", empty_entities)
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Add a ``surrogate`` to distinct (kind, value) rows, avoiding other surrogates and real values of that kind.

    Nearly all entities succeed on the first attempt. The rest retry with several candidates per round. When
    entities generate the same candidate, the earliest attempt takes priority, then the smallest value.
    """
    scratch = ScratchDir(entities.sparkSession)
    entity_keys = ["kind", "value"]
    surrogate_keys = ["kind", "surrogate"]
    pending = scratch.keep(entities)
    reserved = pending.toDF(*surrogate_keys)
    assigned_dfs = []
    first_attempt = 0
    for last_attempt in count(0, MAX_FORMAT_PRESERVING_ATTEMPTS):
        attempts = pending.withColumn(
            "attempt", explode(sequence(lit(first_attempt), lit(last_attempt)))
        )
        candidates = attempts.withColumn(
            "surrogate", pushdown_barrier(_generate_surrogate(secret))
        ).join(reserved, surrogate_keys, "left_anti")
        deduplicated = (
            candidates.groupBy(surrogate_keys)
            .agg(F.min(struct("attempt", "value")).alias("winner"))
            .select(*surrogate_keys, "winner.*")
        )
        assignments = deduplicated.groupBy(entity_keys).agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        round_result = scratch.keep(pending.join(assignments, entity_keys, "left"))

        assigned_dfs.append(round_result.filter(col("surrogate").isNotNull()))
        pending = round_result.filter(col("surrogate").isNull()).select(entity_keys)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved = reserved.unionByName(assigned_dfs[-1].select(surrogate_keys))
        first_attempt = last_attempt + 1


def _normalise_mention() -> Column:
    kind = col("kind")
    digits = _extract_digits(col("mention"))
    number = when(kind == "phone", right(digits, lit(PHONE_DIGITS))).otherwise(digits)
    return when(kind.isin(*_NUMBER_KINDS), number).otherwise(lower("mention"))


def _generate_surrogate(secret: str) -> Column:
    """Generate a candidate surrogate from the ``kind``, ``value`` and ``attempt`` columns."""
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    padding = repeat(
        left(value, lit(1)), greatest(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS, lit(0))
    )
    suffix = (
        when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0))
        .when(
            kind == "name", regexp_extract(value, f"(?<=..)(?:{GENDERED_ENDINGS})$", 0)
        )
        .otherwise("")
    )
    template = concat(padding, left(value, length(value) - length(suffix)))

    def generate_from_seed(seed: Column) -> Column:
        randomised = concat(_randomise_characters(template, seed), suffix)
        return (
            when(kind == "card", _to_card_number(randomised, value))
            .when(
                (kind == "ip_address") & (attempt <= MAX_FORMAT_PRESERVING_ATTEMPTS),
                _generate_ip_address(value, seed),
            )
            .otherwise(randomised)
        )

    return let(
        sha2(
            concat_ws("\n", lit(_hmac_hex(secret, "surrogates")), kind, attempt, value),
            256,
        ),
        generate_from_seed,
    )


def _randomise_characters(template: Column, seed: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(char.rlike(pattern), letters)
                for pattern, letters in ALPHABETS.items()
            )
        )
        replacement = let(
            alphabet,
            lambda chars: substring(
                chars, pmod(xxhash64(seed, index), length(chars)) + 1, 1
            ),
        )
        return when(char.rlike(r"[\p{L}\p{N}]"), replacement).otherwise(char)

    return array_join(transform(split(template, ""), replace_char), "")


def _generate_ip_address(value: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address, preserving the number of digits in each octet."""

    def replace_octet(octet: Column, index: Column) -> Column:
        range_start = element_at(lit([1, 10, 100]), length(octet))
        range_size = element_at(lit([9, 90, 155]), length(octet))
        return (range_start + pmod(xxhash64(seed, index), range_size)).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _to_card_number(digits: Column, original: Column) -> Column:
    """Restore the original first digit and set the check digit to preserve the original Luhn sum modulo 10."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(_luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)),
        )

    return let(
        concat(left(original, lit(1)), regexp_extract(digits, "^.(.*).$", 1)),
        append_check_digit,
    )


def _luhn_sum(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), to_luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )


def _format_surrogate(secret: str) -> Column:
    """Format ``surrogate`` to match the letter case and separators of ``mention``."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")
    dialling_code = left(
        _extract_digits(mention), length(_extract_digits(mention)) - length("value")
    )
    digits = split(concat(dialling_code, surrogate), "")
    formatted_digits = zip_with(
        split(mention, "[0-9]"), digits, lambda sep, digit: concat_ws("", sep, digit)
    )
    char_arrays = split(mention, ""), split(surrogate, "")
    cased_chars = zip_with(
        *char_arrays,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(kind == "title", mention)
        .when(kind == "given_name", _build_given_name_map(secret)[mention])
        .otherwise(
            array_join(
                when(kind.isin(*_NUMBER_KINDS), formatted_digits).otherwise(
                    cased_chars
                ),
                "",
            )
        )
    )


def _build_given_name_map(secret: str) -> Column:
    """Build a one-to-one map from each given name or initial to the next in its list, ordered by HMAC."""
    originals, successors = [], []
    for names in (*GIVEN_NAMES.values(), INITIALS):
        cycle = sorted(names, key=lambda name: _hmac_hex(secret, name))
        originals += cycle
        successors += cycle[1:] + cycle[:1]
    return map_from_arrays(lit(originals), lit(successors))


def _reassemble_text() -> tuple[Column, Column]:
    """Interleave ``gaps`` and ``replacements`` to rebuild the text and its entity spans."""

    def build_entity(replacement: Column, end: Column) -> Column:
        return struct(
            replacement["kind"].alias("kind"),
            (end - length(replacement["text"])).alias("start"),
            end.alias("end"),
        )

    parts = zip_with(
        "gaps",
        "replacements",
        lambda gap, replacement: concat_ws("", gap, replacement["text"]),
    )
    spans = zip_with(
        "replacements",
        prefix_sums(transform(parts, lambda part: length(part))),
        build_entity,
    )
    entities = F.filter(spans, lambda span: span["kind"] != "title")
    return array_join(parts, "").alias("text"), entities.alias("entities")


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9]", "")


def _hmac_hex(secret: str, message: str) -> str:
    return hmac.digest(secret.encode(), message.encode(), "sha256").hex()
