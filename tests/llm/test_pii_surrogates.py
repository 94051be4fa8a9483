"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re

import pytest

from reviewmill.llm.pii_entities import GIVEN_NAMES
from reviewmill.llm.pii_surrogates import assign_surrogates, replace_pii
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.rows import make_df, get_query_plan

# Maps each PII mention to its entity kinds and the regex its surrogate must match.
PII_CASES = {
    "Jo.Doe7@mail.example.com": (
        ["email"],
        r"[B-Z][aeiou]\.[A-Z][aeiou]{2}\d@[a-z]{4}\.[a-z]{7}\.com",
    ),
    "+1 (017) 555-7713": (["phone"], r"\+1 \(0\d\d\) \d{3}-\d{4}"),
    "+49 30 5550123": (["phone"], r"\+49 \d\d \d{7}"),
    "4111 1111 1111 1111": (["card"], r"4\d{3}( \d{4}){3}"),
    "9807915762804491": (["card"], r"9\d{15}"),
    "123-45-6789": (["national_id"], r"\d{3}-\d\d-\d{4}"),
    "192.0.2.44": (["ip_address"], r"(1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.\d\d"),
    "Maria Lopez": (
        ["given_name", "name"],
        rf"({'|'.join(GIVEN_NAMES['latin', 'female'])}) [A-Z][a-z]{{4}}",
    ),
    "Dr. Hans Müller": (
        ["given_name", "name"],
        rf"Dr\. ({'|'.join(GIVEN_NAMES['latin', 'male'])}) [A-Z][a-z]{{5}}",
    ),
    "Prof. Dr. Schmidt": (["name"], r"Prof\. Dr\. [A-Z][a-z]{6}"),
    "Mr Drake": (["name"], r"Mr [A-Z][a-z]{4}"),
    "Mrs. J. K. Stone": (
        ["given_name", "given_name", "name"],
        r"Mrs\. [A-IK-Z]\. [A-JL-Z]\. [A-Z][a-z]{4}",
    ),
    "John F. Miller": (
        ["given_name", "given_name", "name"],
        r"(?!John )[A-Z][a-z]+ [A-EG-Z]\. (?!Miller)\w{6}",
    ),
    "Dr. Orla T. Quill": (
        ["name", "given_name", "name"],
        r"Dr\. (?!Orla)\w{3}a [A-SU-Z]\. (?!Quill)\w{5}",
    ),
    "Анна Петрова": (
        ["given_name", "name"],
        rf"({'|'.join(GIVEN_NAMES['cyrillic', 'female'])}) [А-Я][а-я]{{3}}ова",
    ),
    "Νίκος Παπαδάκης": (
        ["given_name", "name"],
        rf"({'|'.join(GIVEN_NAMES['greek', 'male'])}) [Α-Ω][α-ω]{{6}}ης",
    ),
    "Dr. Պետրոսյան": (["name"], r"Dr\. [Ա-Ֆ][ա-ֆ]{8}"),
    "山田たろう@example.jp": (["email"], r"[一-龥]{2}[あ-ん]{3}@[a-z]{7}\.jp"),
    "홍길동@example.kr": (["email"], r"[가-힣]{3}@[a-z]{7}\.kr"),
    "سمير@example.org": (["email"], r"[\u0621-\u064a]{4}@[a-z]{7}\.org"),
    "रामलाल@example.in": (["email"], r"[क-ह]\u093e[क-ह]{2}\u093e[क-ह]@[a-z]{7}\.in"),
}
REFORMATTED_PII_TEXT = "Ms Lopez, JO.DOE7@MAIL.EXAMPLE.COM, 017.555.7713, 4111-1111-1111-1111; Lopez agreed."
REPEATED_NAMES_TEXT = "Maria waited. Dr. Orla T. Quill met Maria Lopez, and Orla told Maria of plan T. Dr and Tx stay."
CLEAN_ROWS = [
    (
        50,
        "Version 1.2.3.4.5 of 2024-01-15 costs 1,200.50 in New York, not 999.1.1.1 @home.",
    ),
    *make_edge_case_rows(),
]
LONG_ROW = (
    None,
    f"{generate_text(1, 20_000)} {' '.join(f'user{i}@example.org' for i in range(500))}",
)
ROWS = [
    *enumerate(f"\U0001f600 ask {mention}, please" for mention in PII_CASES),
    (40, REFORMATTED_PII_TEXT),
    (41, REPEATED_NAMES_TEXT),
]
ROWS += [LONG_ROW, LONG_ROW, *CLEAN_ROWS]


def luhn_remainder(number: str) -> int:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture(scope="module")
def replaced(spark):
    return replace_pii(documents(spark, ROWS), "first secret").collect()


@pytest.fixture(scope="module")
def surrogates(replaced) -> dict[str, str]:
    texts = {row.doc_id: row.text for row in replaced}
    return {
        mention: re.fullmatch("\U0001f600 ask (.*), please", texts[doc_id])[1]
        for doc_id, mention in enumerate(PII_CASES)
    }


def test_surrogates_preserve_kind_format_script_and_gender(replaced, surrogates):
    entities = {row.doc_id: row.entities for row in replaced}
    for doc_id, (mention, (kinds, pattern)) in enumerate(PII_CASES.items()):
        assert (
            re.fullmatch(pattern, surrogates[mention])
            and surrogates[mention] != mention
        )
        assert [entity.kind for entity in entities[doc_id]] == kinds
        assert entities[doc_id][-1].end == len("x ask ") + len(surrogates[mention])


def test_card_surrogates_preserve_luhn_remainder(surrogates):
    cards = ["4111 1111 1111 1111", "9807915762804491"]
    assert [luhn_remainder(surrogates[card]) for card in cards] == list(
        map(luhn_remainder, cards)
    )


def test_surrogates_are_consistent_across_formats_and_documents(replaced, surrogates):
    surname = surrogates["Maria Lopez"].split()[1]
    email = surrogates["Jo.Doe7@mail.example.com"].upper()
    phone = ".".join(re.findall(r"\d+", surrogates["+1 (017) 555-7713"])[1:])
    card = surrogates["4111 1111 1111 1111"].replace(" ", "-")
    [text] = [row.text for row in replaced if row.doc_id == 40]
    assert text == f"Ms {surname}, {email}, {phone}, {card}; {surname} agreed."


def test_standalone_given_name_matches_full_name_surrogate(replaced, surrogates):
    maria_full = surrogates["Maria Lopez"]
    orla_full = surrogates["Dr. Orla T. Quill"]
    maria = maria_full.split()[0]
    orla = orla_full.split()[1]
    [text] = [row.text for row in replaced if row.doc_id == 41]
    assert (
        text
        == f"{maria} waited. {orla_full} met {maria_full}, and {orla} told {maria} of plan T. Dr and Tx stay."
    )


def test_clean_and_edge_case_rows_are_unchanged(replaced):
    assert_same_rows(
        [row[:2] for row in replaced if not row.entities],
        [(doc_id, text or "") for doc_id, text in CLEAN_ROWS],
    )


def test_duplicate_long_rows_are_replaced_fully_and_identically(replaced):
    first, second = (row for row in replaced if len(row.entities) == 500)
    addresses = {first.text[entity.start : entity.end] for entity in first.entities}
    assert (
        first == second
        and len(addresses) == 500
        and addresses == set(first.text.split()[20_000:])
    )
    assert (
        first.text.startswith(generate_text(1, 20_000)) and "example" not in first.text
    )


def test_surrogates_are_deterministic_per_secret(spark, replaced):
    same_secret_df, other_secret_df = (
        replace_pii(documents(spark, ROWS[:1]), secret)
        for secret in ("first secret", "second secret")
    )
    assert (
        same_secret_df.first() in replaced and other_secret_df.first() not in replaced
    )
    assert not re.search("Python|InArrow", get_query_plan(same_secret_df))


def test_surrogates_do_not_collide_in_small_value_space(spark):
    values = [f"{number:02d}" for number in range(70)]
    entities_df = make_df(
        spark, "kind string, value string", [("phone", value) for value in values]
    )
    surrogate_by_value = {
        row.value: row.surrogate
        for row in assign_surrogates(entities_df, "secret").collect()
    }
    assert (
        sorted(surrogate_by_value) == values
        and len({*surrogate_by_value.values(), *values}) == 140
    )
    assert sum(len(surrogate) == 2 for surrogate in surrogate_by_value.values()) > 20


def test_empty_input(spark):
    assert replace_pii(documents(spark, []), "secret").collect() == []
