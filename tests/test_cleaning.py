"""Tests for value parsers and the strict and lenient cleaning profiles."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from reviewmill.functions import values
from reviewmill.operators.cleaning import clean_lenient, clean_strict, rejected_rows
from tests.compare import assert_same_rows
from tests.rows import day, make_export_df, make_df, raw

UNPARSEABLE_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "five",
        "4,5",
        "5d",
        "0x10",
        "NaN",
        "Infinity",
        "1 2",
        "٤",
        " 4",
        ".",
    ]
)

PARSER_CASES = {
    values.parse_stars: UNPARSEABLE_CASES
    | {
        "5": 5,
        " 4.9\t": 4,
        "-1.5": -1,
        "+2.": 2,
        ".5": 0,
        "1E1": 10,
        "2147483647.9": 2147483647,
        "3e9": None,
    },
    values.parse_rating: UNPARSEABLE_CASES
    | {"5": 5.0, " 4.5 ": 4.5, "-.5e1": -5.0, "3e9": 3e9, "1e999": None},
    values.parse_customer_id: UNPARSEABLE_CASES
    | {
        "007": 7,
        " +7\n": 7,
        "-2147483648": -2147483648,
        "3000000000": None,
        "12.0": None,
        "1e2": None,
    },
    values.parse_parameter_int: UNPARSEABLE_CASES
    | {"05": 5, "-0": 0, " 5": None, "5\n": None, "2147483648": None},
    values.parse_verified: {
        "1": True,
        " tRuE\t": True,
        "0": False,
        "Y": False,
        "01": False,
        "": False,
        None: False,
    },
}

EXPORT_ROWS = [
    raw("plain"),
    raw("plain"),
    raw("unverified", verified="Y"),
    raw("other date", date="1/2/24"),
    raw("junk date", date="02-30-24"),
    raw("no date", date=""),
    raw("half star", stars="4.5"),
    raw("junk star", stars="five", date=None),
    raw("word star", stars="five"),
    raw("nan star", stars="NaN"),
    raw("no star", stars=None),
    raw("huge customer", customer="3000000000", body=""),
    raw("no product", product="", stars=None),
    raw(None, product=None),
]


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers_return_expected_values(spark, either_ansi_mode, parse):
    input_df = make_df(
        spark, "text string", [(text,) for text in PARSER_CASES[parse]]
    ).repartition(1)
    assert (
        dict(input_df.select("text", parse(col("text"))).collect())
        == PARSER_CASES[parse]
    )


def test_parse_stars_truncates_exactly_at_any_precision(spark, either_ansi_mode):
    integer_parts = [
        "0",
        "2",
        "009",
        "10",
        "299999999999999999",
        "2147483647",
        "2147483648",
        "9223372036854775808",
    ]
    fractional_parts = [
        "",
        ".",
        ".5",
        "." + "9" * 17,
        "." + "9" * 60,
        "." + "0" * 30 + "1",
    ]
    numeric_strings = map(
        "".join,
        product(
            ["", " +", "-"],
            integer_parts,
            fractional_parts,
            ["", " ", "e1", "E-1\n", "e-17", "e400"],
        ),
    )
    truncated = {text: int(Decimal(text)) for text in numeric_strings}
    input_df = make_df(
        spark, "text string", [(text,) for text in truncated]
    ).repartition(1)
    expected = {
        text: stars if -(2**31) <= stars < 2**31 else None
        for text, stars in truncated.items()
    }
    assert (
        dict(input_df.select("text", values.parse_stars(col("text"))).collect())
        == expected
    )


def test_strict_cleaning_casts_before_filtering(spark, either_ansi_mode):
    assert_same_rows(
        clean_strict(make_export_df(spark, *EXPORT_ROWS)),
        [
            ("plain", "P1", 1, 5, day(1), True, "fine"),
            ("plain", "P1", 1, 5, day(1), True, "fine"),
            ("unverified", "P1", 1, 5, day(1), False, "fine"),
            ("other date", "P1", 1, 5, day(2), True, "fine"),
            ("half star", "P1", 1, 4, day(1), True, "fine"),
            ("huge customer", "P1", None, 5, day(1), True, None),
        ],
    )


def test_lenient_cleaning_filters_before_casting(spark, either_ansi_mode):
    assert_same_rows(
        clean_lenient(make_export_df(spark, *EXPORT_ROWS)),
        [
            ("plain", "P1", 1, 5.0, day(1), True, "fine"),
            ("plain", "P1", 1, 5.0, day(1), True, "fine"),
            ("other date", "P1", 1, 5.0, None, True, "fine"),
            ("junk date", "P1", 1, 5.0, None, True, "fine"),
            ("half star", "P1", 1, 4.5, day(1), True, "fine"),
            ("word star", "P1", 1, None, day(1), True, "fine"),
            ("huge customer", "P1", None, 5.0, day(1), True, None),
        ],
    )


def test_rejected_rows_report_first_rejection_reason(spark):
    rejected = rejected_rows(make_export_df(spark, *EXPORT_ROWS)).collect()
    assert all(row[:-1] in EXPORT_ROWS for row in rejected)
    assert {row.review_id: row.reason for row in rejected} == {
        None: "missing_review_id",
        "no product": "missing_product_id",
        "no star": "missing_rating",
        "junk star": "bad_rating",
        "word star": "bad_rating",
        "nan star": "bad_rating",
        "no date": "missing_date",
        "junk date": "bad_date",
    }
