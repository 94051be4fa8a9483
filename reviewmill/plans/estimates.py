"""Approximate queries: distinct counts, heavy hitters and quantiles for response sizing."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs.sketches import store_daily_sketches
from reviewmill.operators import estimates, keyed
from reviewmill.plans import inputs


def approx_product_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per product."""
    return estimates.estimate_product_reviewers(inputs.strict(spark, data_dir))


def approx_period_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and product counts per period from stored daily sketches."""
    sketches = store_daily_sketches(
        inputs.strict(spark, data_dir), inputs.new_output_path(spark)
    )
    return estimates.estimate_period_distinct_counts(
        sketches.read(), inputs.read_periods(spark, data_dir)
    )


def approx_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among products, verified reviewers, low raters and high raters."""
    return estimates.find_heavy_hitters(inputs.strict(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reviews per product, reviews per customer and text length for response sizing."""
    strict_df = inputs.strict(spark, data_dir)
    return estimates.estimate_activity_quantiles(
        keyed.reviews_by_product(strict_df), keyed.reviews_by_customer(strict_df)
    )
