"""PII entity definitions and the column expressions that detect them."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_repeat,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reviewmill.llm.expressions import let

# Honorifics that precede a person's name.
TITLES = (
    *(
        "Mr",
        "Mrs",
        "Ms",
        "Miss",
        "Dr",
        "Prof",
        "Herr",
        "Frau",
        "Mme",
        "Mlle",
        "Sr",
        "Sra",
    ),
    *("Господин", "Госпожа", "Κύριος", "Κυρία"),
)
# Common given names by script and gender. A name is replaced with another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lucia Maria Marie Mary Monika Olivia Patricia Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Diego George Hans Henry Jacques James Javier John "
        "Joseph Juan Klaus Louis Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
INITIALS = [f"{letter}." for letter in string.ascii_uppercase]

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
# Entity types detected by format. Card check digits are not validated, since a mistyped number is still sensitive.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,63}+@[\p{L}\p{N}][\p{L}\p{M}\p{N}.-]{0,252}\.\p{L}{2,24}",
    "ip_address": rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+[0-9](?:[ .-]?[0-9]){7,14}"
    ),
}

_NAME = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_NAME_PREFIX = rf"{_TITLE}(?: {_TITLE}){{0,2}}|{'|'.join(ALL_GIVEN_NAMES)}"
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:{_NAME_PREFIX})(?: [A-Z]\.){{0,2}}(?: {_NAME}(?: [A-Z]\.){{0,2}})? {_NAME}"
_NUMBER = (
    "(?=[0-9+(])(?:"
    + "|".join(pattern for kind, pattern in ENTITY_PATTERNS.items() if kind != "email")
    + ")"
)
_BEFORE = r"(?<![\p{L}\p{N}])(?:"
_AFTER = r")(?![\p{L}\p{N}])"
_ANY_ENTITY = "|".join([ENTITY_PATTERNS["email"], _NUMBER, _PERSON])


def has_entities(text: Column) -> Column:
    """Return whether the text contains any PII that ``split_mentions`` would detect."""
    return text.rlike(_BEFORE + _ANY_ENTITY + _AFTER)


def split_mentions(text: Column) -> Column:
    """Split a text into PII ``mentions`` and the ``gaps`` before, between and after them.

    Person names are detected by a prefix of up to three titles or a known given name. Each word and initial of
    a name is a separate mention, and other occurrences of its words in the same text are also matched.
    """

    def is_person(match: Column) -> Column:
        return match.rlike(r"^\p{Lu}")

    def split_match(match: Column) -> Column:
        return when(is_person(match), split(match, " ")).otherwise(array(match))

    def get_leading_gaps(gap: Column, match: Column) -> Column:
        return array_prepend(array_repeat(lit(" "), size(split_match(match)) - 1), gap)

    def split_on_pattern(pattern: Column) -> Column:
        return let(
            regexp_extract_all(text, pattern, 0),
            lambda matches: struct(
                flatten(
                    zip_with(split(text, pattern), matches, get_leading_gaps)
                ).alias("gaps"),
                flatten(transform(matches, split_match)).alias("mentions"),
            ),
        )

    person_matches = regexp_extract_all(text, lit(_BEFORE + _PERSON + _AFTER), 0)
    name_parts = array_distinct(flatten(transform(person_matches, split_match)))
    names = F.filter(name_parts, lambda part: ~part.endswith(".") & ~part.isin(*TITLES))
    # Sort descending so that the regex tries a hyphenated name before its first part.
    alternatives = concat_ws("|", lit(_ANY_ENTITY), sort_array(names, asc=False))
    return let(concat(lit(_BEFORE), alternatives, lit(_AFTER)), split_on_pattern)


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type: a key of ``ENTITY_PATTERNS``, title, given_name (including initials) or name."""
    entity_type = when(rtrim(mention, lit(".")).isin(*TITLES), "title")
    entity_type = entity_type.when(
        mention.isin(*ALL_GIVEN_NAMES, *INITIALS), "given_name"
    )
    for label, pattern in ENTITY_PATTERNS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), label)
    return entity_type.otherwise("name")
