"""Top-N product and customer rankings for a single day, per day and per reporting period."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs.serving import get_top_n_for_day
from reviewmill.operators import rankings
from reviewmill.operators.counters import (
    HIGH_RATER,
    LOW_RATER,
    PRODUCT,
    VERIFIED,
    Counter,
    compute_daily_counts,
)
from reviewmill.operators.periods import sum_counts_by_period
from reviewmill.operators.rankings import DEFAULT_LIMIT
from reviewmill.plans import inputs
from reviewmill.scale.numbering import validate_limit

# Default ranking parameters.
DAY = datetime.date(2024, 1, 15)
LIMIT_EACH_DAY = 3


def top_products_day(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = DAY,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most reviewed products on the given day."""
    return _rank_top_for_day(spark, data_dir, PRODUCT, day, limit)


def top_verified_customers_day(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = DAY,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the customers with the most verified reviews on the given day."""
    return _rank_top_for_day(spark, data_dir, VERIFIED, day, limit)


def top_haters_day(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = DAY,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the customers with the most one- and two-star reviews on the given day."""
    return _rank_top_for_day(spark, data_dir, LOW_RATER, day, limit)


def top_backers_day(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = DAY,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the customers with the most four- and five-star reviews on the given day."""
    return _rank_top_for_day(spark, data_dir, HIGH_RATER, day, limit)


def top_products_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reviewed products per reporting period."""
    return _rank_top_per_period(spark, data_dir, PRODUCT)


def top_verified_customers_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the most verified reviews per reporting period."""
    return _rank_top_per_period(spark, data_dir, VERIFIED)


def top_haters_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the most one- and two-star reviews per reporting period."""
    return _rank_top_per_period(spark, data_dir, LOW_RATER)


def top_backers_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the most four- and five-star reviews per reporting period."""
    return _rank_top_per_period(spark, data_dir, HIGH_RATER)


def period_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and active days per product and reporting period."""
    return sum_counts_by_period(
        _read_daily_counts(spark, data_dir, PRODUCT),
        PRODUCT.id_column,
        inputs.read_periods(spark, data_dir),
    )


def top_products_each_day(
    spark: SparkSession, data_dir: str, limit: int = LIMIT_EACH_DAY
) -> DataFrame:
    """Return the most reviewed products per day."""
    return rankings.rank_top_per_day(
        _read_daily_counts(spark, data_dir, PRODUCT), PRODUCT, limit
    )


def rolling_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reviewed products per rolling seven-day window, with their previous day's rank."""
    return rankings.rank_top_per_rolling_window(
        _read_daily_counts(spark, data_dir, PRODUCT), PRODUCT
    )


def _read_daily_counts(
    spark: SparkSession, data_dir: str, counter: Counter
) -> DataFrame:
    return compute_daily_counts(inputs.strict(spark, data_dir), counter)


def _rank_top_for_day(
    spark: SparkSession, data_dir: str, counter: Counter, day: datetime.date, limit: int
) -> DataFrame:
    validate_limit(limit)
    return get_top_n_for_day(
        inputs.build_warehouse(spark, data_dir, counter.table), counter, day, limit
    )


def _rank_top_per_period(
    spark: SparkSession, data_dir: str, counter: Counter
) -> DataFrame:
    return rankings.rank_top_per_period(
        _read_daily_counts(spark, data_dir, counter),
        counter,
        inputs.read_periods(spark, data_dir),
    )
