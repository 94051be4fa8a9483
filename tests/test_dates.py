"""Tests for date parsing, using Python's strptime as the reference implementation."""

import contextlib
import datetime
import random

from pyspark.sql.functions import col

from reviewmill.functions import dates
from tests.rows import make_df

# Accepted date formats in strptime syntax, in order of precedence.
FORMATS = ("%Y-%m-%d", "%m-%d-%y", "%m/%d/%y", "%Y/%m/%d", "%d-%m-%y", "%d/%m/%y")
DAY_FIRST_ORDER = (1, 4, 5, 6, 2, 3)

# Each case is (input text, expected date using all six formats, expected date using ISO only).
CASES = [
    ("2015-01-31", "2015-01-31", "2015-01-31"),
    ("2015-1-5", "2015-01-05", None),
    ("2015-01- 5", "2015-01-05", None),
    (" 2015-01-31\t", "2015-01-31", None),
    ("2015-01-31\n", "2015-01-31", None),
    ("05/06/15", "2015-05-06", None),
    ("13/05/15", "2015-05-13", None),
    ("12-31-68", "2068-12-31", None),
    ("12-31-69", "1969-12-31", None),
    ("2-29-00", "2000-02-29", None),
    ("0001-01-01", "0001-01-01", "0001-01-01"),
    ("1582-10-10", "1582-10-10", "1582-10-10"),
    ("1900-02-29", None, None),
    ("0000-01-01", None, None),
    ("2015-01- 05", None, None),
    ("2015-01-31T00:00", None, None),
    ("2015-01/31", None, None),
    ("01/31/2015", None, None),
    ("２０１５-01-31", None, None),
    ("2015", None, None),
    ("today", None, None),
    ("", None, None),
    (None, None, None),
]


def parse_with_all_formats(text: str) -> dict[int, datetime.date]:
    """Return the parsed date for each matching format, keyed by 1-based format number."""
    matches = {}
    for format_number, fmt in enumerate(FORMATS, 1):
        with contextlib.suppress(ValueError):
            matches[format_number] = datetime.datetime.strptime(
                text.strip(), fmt
            ).date()
    return matches


def generate_date_strings(count: int) -> set[str]:
    rng = random.Random(1)

    def generate_day_or_month() -> str:
        return rng.choice(["{}", "{:02}", "{:02}", "{:2}"]).format(
            rng.randrange(rng.choice([13, 34]))
        )

    date_strings = set()
    while len(date_strings) < count:
        year_first = [
            f"{rng.choice([0, 1, 1900, 2000, rng.randrange(10_000)]):04}",
            generate_day_or_month(),
            generate_day_or_month(),
        ]
        year_last = [
            generate_day_or_month(),
            generate_day_or_month(),
            f"{rng.randrange(100):02}",
        ]
        padding = rng.choice(["", "", "", " ", "\t", " ", "\x1f"])
        date_strings.add(
            padding
            + rng.choice("--//.").join(rng.choice([year_first, year_last]))
            + padding
        )
    return date_strings


def test_parses_known_date_strings(spark, either_ansi_mode):
    text_col = col("text")
    parsed_df = make_df(spark, "text string", [case[:1] for case in CASES]).select(
        text_col,
        dates.parse_review_date(text_col).cast("string"),
        dates.parse_iso_date(text_col).cast("string"),
    )
    assert parsed_df.collect() == CASES


def test_parsing_matches_strptime_on_random_date_strings(spark):
    text_col = col("text")
    input_df = make_df(
        spark, "text string", [(text,) for text in generate_date_strings(30_000)]
    ).repartition(2)
    parsed_df = input_df.select(
        text_col,
        dates.date_format_number(text_col).alias("number"),
        dates.parse_review_date(text_col).alias("month_first"),
        dates.parse_review_date(text_col, dates.DAY_FIRST).alias("day_first"),
    )
    seen_formats = set()
    for row in parsed_df.toArrow().to_pylist():
        matches = parse_with_all_formats(row["text"])
        format_number = min(matches, default=None)
        day_first = matches.get(min(matches, key=DAY_FIRST_ORDER.index, default=None))
        assert (row["number"], row["month_first"], row["day_first"]) == (
            format_number,
            matches.get(format_number),
            day_first,
        ), row
        seen_formats.add(format_number)
    assert seen_formats == {None, 1, 2, 3, 4, 5, 6}
