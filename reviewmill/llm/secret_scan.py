"""Detect credentials using regex patterns and sliding-window Shannon entropy.

The scan is a single column expression, so it needs no shuffle and no Python on the executors.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reviewmill.functions.barrier import pushdown_barrier
from reviewmill.llm.documents import select_texts
from reviewmill.llm.expressions import let, find_match_spans


class SecretPattern(NamedTuple):
    """A regex whose matches are reported when the given capture group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet used by generated keys and its entropy threshold in bits per character."""

    kind: str
    alphabet: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
WINDOW = 20
# Ordered narrowest to widest; a candidate uses the first class that contains all its characters. The thresholds
# are tuned for 20-character windows, where random keys average 3.4, 3.8, 4.0 and 4.0 bits.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits + "=", 3.5),
    CharacterClass("entropy_alphanumeric", string.ascii_letters + string.digits, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-=", 3.8
    ),
)
# The entropy scan skips candidates that match any of these patterns, regardless of their entropy.
ALLOW_LIST = (
    # Numbers and UUIDs.
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Words, paths and identifiers: no digit is adjacent to a letter, and each inner capital starts a camelCase word.
    r"^(?!.*(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z](?![a-z]{2})))",
    # Placeholders and sequential characters.
    r"(?i:example|sample|dummy|placeholder|changeme|xxxxx|abcdefg|1234567)",
    # Integrity checksums of packages and scripts.
    r"^sha(?:1|256|384|512)-",
)


def scan_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = WINDOW,
) -> DataFrame:
    """Return each row's doc_id and ``findings``, an array of (kind, start, end, entropy).

    Offsets are zero-based code points, end exclusive. Findings are sorted by start, then by kind as listed in
    ``SECRET_PATTERNS`` and ``char_classes``. Every pattern match is reported, with null entropy. A run of at
    least ``window`` key characters is reported in full if any of its windows reaches the entropy threshold of
    its character class and it matches no allow-list pattern.

    Null and empty texts have no findings, and texts are never truncated. Duplicate rows and null ids get no
    special handling; empty input returns no rows.
    """
    text = col("text")
    pattern_findings = [
        _scan_for_pattern(text, pattern, rank)
        for rank, pattern in enumerate(SECRET_PATTERNS)
    ]
    sorted_findings = sort_array(
        concat(
            *pattern_findings,
            _scan_for_high_entropy(text, allow_list, char_classes, window),
        )
    )
    findings = transform(
        sorted_findings,
        lambda finding: struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        ),
    )
    return select_texts(docs).select(
        "doc_id", pushdown_barrier(findings).alias("findings")
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a value at least ``window`` long.

    Given character counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. The sum is updated
    incrementally: each step changes only the terms for the characters entering and leaving the window.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        increase = entropy_term(counts[incoming] + 1) - entropy_term(counts[incoming])
        decrease = when(
            outgoing >= 0,
            entropy_term(counts[outgoing]) - entropy_term(counts[outgoing] - 1),
        ).otherwise(0.0)
        total = state["total"] + when(incoming == outgoing, 0.0).otherwise(
            increase - decrease
        )
        new_counts = transform(
            counts,
            lambda count, i: count
            + (i == incoming).cast("int")
            - (i == outgoing).cast("int"),
        )
        return build_state(
            new_counts, total, when(step["full"], least(state["lowest"], total))
        )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"),
            total.alias("total"),
            min_total.cast("double").alias("lowest"),
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            outgoing = coalesce(get(symbols, i - window), lit(-1))
            return struct(
                symbol.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window - 1).alias("full"),
            )

        return transform(symbols, build_step)

    symbols = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    initial_state = build_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None)
    )
    min_total = aggregate(let(symbols, build_steps), initial_state, slide_window)[
        "lowest"
    ]
    return F.round(log2(lit(window)) - min_total / window, 6)


def _build_finding(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    fields = {
        "start": match["start"],
        "rank": lit(rank),
        "kind": lit(kind),
        "end": match["end"],
    }
    return struct(
        *(value.alias(name) for name, value in fields.items()), entropy.alias("entropy")
    )


def _scan_for_pattern(text: Column, secret_pattern: SecretPattern, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(
                regexp_extract(
                    match["value"], secret_pattern.pattern, secret_pattern.group
                )
            )
            >= secret_pattern.min_length
        )

    matches = F.filter(find_match_spans(text, secret_pattern.pattern), is_long_enough)
    return transform(
        matches,
        lambda match: _build_finding(
            match, rank, secret_pattern.kind, lit(None).cast("double")
        ),
    )


def _scan_for_high_entropy(
    text: Column,
    allow_list: Sequence[str],
    char_classes: Sequence[CharacterClass],
    window: int,
) -> Column:
    def is_allowed(match: Column) -> Column:
        return match["value"].rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )

    def check_entropy(match: Column, rank: int, char_class: CharacterClass) -> Column:
        return let(
            max_window_entropy(match["value"], char_class.alphabet, window),
            lambda entropy: when(
                entropy >= char_class.min_entropy,
                _build_finding(match, rank, char_class.kind, entropy),
            ),
        )

    def classify_candidate(match: Column) -> Column:
        finding = when(is_allowed(match), None)
        for rank, char_class in enumerate(char_classes, len(SECRET_PATTERNS)):
            finding = finding.when(
                match["value"].rlike(
                    f"^{_build_char_class_regex(char_class.alphabet)}+$"
                ),
                check_entropy(match, rank, char_class),
            )
        return finding

    candidate_regex = f"{_build_char_class_regex(''.join(char_class.alphabet for char_class in char_classes))}{{{window},}}"
    return array_compact(
        transform(find_match_spans(text, candidate_regex), classify_candidate)
    )


def _build_char_class_regex(alphabet: str) -> str:
    return (
        "["
        + "".join(
            char if char.isalnum() else "\\" + char for char in sorted(set(alphabet))
        )
        + "]"
    )
