"""Column expressions for parsing the numeric and boolean fields of an export.

Each value is parsed independently, so results never depend on other rows in the file. A regex
guards every cast because Spark also accepts literals such as ``5d``, ``0x1p2`` or ``Infinity``.
Unparseable input returns null regardless of ANSI mode.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    find_in_set,
    lit,
    lower,
    ltrim,
    rpad,
    signum,
    substring_index,
    translate,
    when,
)

# The rating scale, and the ratings that count as low ("hater") or high ("backer").
STARS = (1, 2, 3, 4, 5)
LOW_STARS = (1, 2)
HIGH_STARS = (4, 5)

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def is_missing(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")


def parse_rating(text: Column) -> Column:
    """Parse a finite decimal number without truncating it."""
    rating = text.try_cast("double")
    return _parse_stars_fast_path(text).when(
        _matches_trimmed(text, _DECIMAL) & (F.abs(rating) < float("inf")), rating
    )


def parse_stars(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero. Return null on 32-bit overflow."""
    return _parse_stars_fast_path(text).when(
        _matches_trimmed(text, _DECIMAL), _truncate_decimal(text).try_cast("int")
    )


def parse_customer_id(text: Column) -> Column:
    """Parse a 32-bit integer id. Return null on overflow, since wrapping would produce the wrong id."""
    return when(_matches_trimmed(text, _INTEGER), text.try_cast("int"))


def parse_parameter_int(text: Column) -> Column:
    """Parse a request parameter as a 32-bit integer. Surrounding whitespace is not allowed."""
    return when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("int"))


def parse_verified(text: Column) -> Column:
    """Return true for ``1`` or ``true`` (case-insensitive) and false for anything else, including null."""
    is_unverified = text.isNull() | (text == "0")
    return ~is_unverified & ((text == "1") | _matches_trimmed(text, "1|true"))


def is_flag(text: Column) -> Column:
    """Check whether the string is a recognized boolean literal."""
    return _matches_trimmed(text, "1|0|true|false")


def is_nan(text: Column) -> Column:
    """Check whether the string is a NaN literal, which exporters write for a missing rating."""
    return _matches_trimmed(text, "nan")


def is_low() -> Column:
    """Check whether the parsed ``star_rating`` is one or two stars."""
    return col("star_rating").isin(*LOW_STARS)


def is_high() -> Column:
    """Check whether the parsed ``star_rating`` is four or five stars."""
    return col("star_rating").isin(*HIGH_STARS)


def _parse_stars_fast_path(text: Column) -> Column:
    """Build an initial ``when`` branch that parses the common single-digit ratings without a regex."""
    stars = find_in_set(text, lit(",".join(map(str, STARS))))
    return when(stars > 0, stars)


def _truncate_decimal(text: Column) -> Column:
    """Truncate a decimal string toward zero. Exact for results of up to ten digits.

    Casting to double rounds 2.99999999999999999 up to 3. Comparing the result with the leading digits
    of the input detects this so that it can be corrected.
    """
    integer_part = text.try_cast("double").try_cast("bigint")
    mantissa = translate(
        substring_index(lower(text), "e", 1), f"+-.{string.whitespace}", ""
    )
    digits = rpad(ltrim(mantissa, lit("0")), 10, "0")
    rounded_up = ~digits.startswith(ltrim(integer_part.cast("string"), lit("-")))
    return integer_part - when(rounded_up, signum(integer_part).cast("int")).otherwise(
        0
    )


def _matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether the string fully matches ``pattern``, ignoring case and surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*(?i:{pattern})\s*\z")
