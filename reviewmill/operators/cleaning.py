"""Strict and lenient cleaning profiles. They keep different rows, so their totals differ by design.

Strict cleaning parses values first and then drops incomplete rows; it feeds the keyed review tables and
the daily counters. Lenient cleaning drops incomplete and unverified rows first and keeps the rest even
if parsing fails; it feeds the summary collections. Neither deduplicates. Columns other than the seven
review columns pass through, and both profiles also support streaming DataFrames.
"""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from reviewmill.columns import REQUIRED_COLUMNS, REVIEW_COLUMNS
from reviewmill.functions import values
from reviewmill.functions.barrier import pushdown_barrier
from reviewmill.functions.dates import parse_iso_date, parse_review_date

_LENIENT_COLUMNS = ("lenient_keeps", "lenient_rating", "lenient_date")


def clean_strict(raw_reviews: DataFrame) -> DataFrame:
    """Return typed reviews that have a review id, a product id, a parseable rating and a date in a known format."""
    return strict_rows(type_reviews(raw_reviews))


def clean_lenient(raw_reviews: DataFrame) -> DataFrame:
    """Return complete, verified reviews. Unparseable ratings and non-ISO dates become null."""
    return lenient_rows(type_reviews(raw_reviews))


def type_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Parse every row for both cleaning profiles, so that they can share one scan of an export.

    The seven review columns hold the strict values. ``lenient_keeps``, ``lenient_rating`` and
    ``lenient_date`` hold the lenient profile's filter flag and values. Jobs that do not need the text
    may omit ``review_body``.
    """
    input_columns = raw_reviews.columns
    body_columns = (
        [values.null_if_empty(col("review_body")).alias("review_body")]
        if "review_body" in input_columns
        else []
    )
    extra_columns = [name for name in input_columns if name not in REVIEW_COLUMNS]
    return raw_reviews.select(
        *_typed_columns(raw_reviews.sparkSession.sparkContext),
        *body_columns,
        *extra_columns,
    )


def passes_strict_cleaning() -> Column:
    """Return a predicate for the ``type_reviews`` rows whose required columns are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def strict_rows(typed: DataFrame) -> DataFrame:
    """Apply the strict profile to the output of ``type_reviews``."""
    with_barrier = typed.withColumn("review_date", pushdown_barrier(col("review_date")))
    return with_barrier.filter(passes_strict_cleaning()).drop(*_LENIENT_COLUMNS)


def lenient_rows(typed: DataFrame) -> DataFrame:
    """Apply the lenient profile to the output of ``type_reviews``."""
    lenient_values = {
        "star_rating": col("lenient_rating"),
        "review_date": col("lenient_date"),
    }
    return (
        typed.filter("lenient_keeps")
        .withColumns(lenient_values)
        .drop(*_LENIENT_COLUMNS)
    )


def rejected_rows(raw_reviews: DataFrame) -> DataFrame:
    """Return the raw rows that strict cleaning rejects, with the first ``reason`` that applies."""
    rating = col("star_rating")
    date = col("review_date")
    reason = (
        when(values.is_missing(col("review_id")), "missing_review_id")
        .when(values.is_missing(col("product_id")), "missing_product_id")
        .when(values.is_missing(rating), "missing_rating")
        .when(values.parse_stars(rating).isNull(), "bad_rating")
        .when(values.is_missing(date), "missing_date")
        .when(parse_review_date(date).isNull(), "bad_date")
    )
    return raw_reviews.withColumn("reason", reason).filter(col("reason").isNotNull())


@lru_cache(maxsize=1)
def _typed_columns(context: SparkContext) -> tuple[Column, ...]:
    """Build the parsing expressions, cached per SparkContext because they take hundreds of JVM calls to create."""
    raw = {name: col(name) for name in REVIEW_COLUMNS}
    verified = values.parse_verified(raw["verified_purchase"])
    passes_lenient = verified
    for name in REQUIRED_COLUMNS:
        passes_lenient &= ~values.is_missing(raw[name])
    typed = {
        "review_id": values.null_if_empty(raw["review_id"]),
        "product_id": values.null_if_empty(raw["product_id"]),
        "customer_id": values.parse_customer_id(raw["customer_id"]),
        "star_rating": values.parse_stars(raw["star_rating"]),
        "review_date": parse_review_date(raw["review_date"]),
        "verified_purchase": verified,
        "lenient_keeps": passes_lenient & ~values.is_nan(raw["star_rating"]),
        "lenient_rating": values.parse_rating(raw["star_rating"]),
        "lenient_date": parse_iso_date(raw["review_date"]),
    }
    return tuple(column.alias(name) for name, column in typed.items())
