"""Column expressions for parsing review dates in multiple formats.

Spark's date parser alone is not enough: it maps every two-digit year to the 2000s and accepts
year 0000. Instead, a regex detects the format, the string is normalized to year-month-day,
and a cast validates the date. Unparseable input returns null regardless of ANSI mode.
"""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, when

# Accepted date formats in priority order; the first match is used.
MONTH_FIRST = ("YYYY-M-D", "M-D-YY", "M/D/YY", "YYYY/M/D", "D-M-YY", "D/M/YY")
DAY_FIRST = ("YYYY-M-D", "YYYY/M/D", "D-M-YY", "D/M/YY", "M-D-YY", "M/D/YY")

_FIELD = re.compile("[YMD]+")
_FIELD_PATTERNS = {
    "YYYY": r"(?!0000)(\d{4})",
    "YY": r"(\d\d)",
    "M": r"(1[0-2]|0?[1-9])",
    "D": r"(?: (?=\d(?!\d)))?(3[01]|[12]\d|0?[1-9])",
}
_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*"
_ISO_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
# Two-digit years from 69 to 99 map to the 1900s, the rest to the 2000s.
_ENDS_IN_1900S = r"\A\D*\d+\D+\d+\D(?:69|[7-9])"
_BEGINS_WITH_CENTURY = r"\A\D*\d{4}"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date with no surrounding whitespace. Return null for any other input."""
    return when(text.rlike(_ISO_DAY), text).try_cast("date")


def parse_review_date(text: Column, formats: Sequence[str] = MONTH_FIRST) -> Column:
    """Parse a date using the first matching format in ``formats``, ignoring surrounding whitespace.

    A string that matches a format but is not a valid date needs no fallback: its day is above 28,
    so it cannot be the month in a later format. ISO dates, which make up most of any export, skip
    normalization.
    """
    pattern = _build_date_pattern(formats)
    century = (
        when(text.rlike(_BEGINS_WITH_CENTURY), "")
        .when(text.rlike(_ENDS_IN_1900S), "19")
        .otherwise("20")
    )
    normalized = concat(
        century, regexp_replace(text, pattern, _build_ymd_replacement(formats))
    )
    return (
        when(text.rlike(_ISO_DAY), text)
        .when(text.rlike(pattern), normalized)
        .try_cast("date")
    )


def date_format_number(text: Column) -> Column:
    """Return the 1-based index of the ``MONTH_FIRST`` format that parses the string, or null if none does."""
    matches = (
        when(text.rlike(_build_date_pattern([fmt])), index)
        for index, fmt in enumerate(MONTH_FIRST, 1)
    )
    return when(parse_review_date(text).isNotNull(), coalesce(*matches))


def date_literal(day: datetime.date) -> Column:
    """Build a date literal for any year; ``lit`` fails on years below 1000."""
    return lit(day.isoformat()).cast("date")


def month_index(year: Column, month: Column) -> Column:
    """Return a month index in which consecutive months differ by one, even across year boundaries."""
    return year * 12 + month - 1


def _build_date_pattern(formats: Sequence[str]) -> str:
    """Build a regex with one alternative per format and one capture group per field."""
    alternatives = _FIELD.sub(
        lambda match: _FIELD_PATTERNS[match.group()], "|".join(formats)
    )
    return rf"\A{_PADDING}(?:{alternatives}){_PADDING}\z"


def _build_ymd_replacement(formats: Sequence[str]) -> str:
    """Build the year-month-day replacement string for ``_build_date_pattern``.

    It references the capture groups of all formats; only those of the matching format are non-empty.
    """
    group_refs = {"Y": "", "M": "", "D": ""}
    for index, field in enumerate(_FIELD.findall("|".join(formats)), 1):
        group_refs[field[0]] += f"${index}"
    return "-".join(group_refs.values())
