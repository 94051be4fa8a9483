"""Queries for the nine serving tables."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import counters, summaries
from reviewmill.plans import inputs


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the verified review count and average rating per product."""
    return summaries.product_review_stats(inputs.read_lenient(spark, data_dir))


def customer_verified_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified reviews per customer."""
    return summaries.customer_verified_totals(inputs.read_lenient(spark, data_dir))


def product_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified reviews per product and month."""
    return summaries.product_month_trends(inputs.read_lenient(spark, data_dir))


def reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review table keyed and sorted for lookups by product and star rating."""
    warehouse = inputs.build_warehouse(spark, data_dir, "reviews_by_product")
    return warehouse.reviews_by_product.read().drop("load_seq")


def reviews_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review table keyed and sorted for lookups by customer."""
    warehouse = inputs.build_warehouse(spark, data_dir, "reviews_by_customer")
    return warehouse.reviews_by_customer.read().drop("load_seq")


def product_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per day and product."""
    return counters.compute_daily_counts(
        inputs.strict(spark, data_dir), counters.PRODUCT
    )


def verified_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified reviews per day and customer."""
    return counters.compute_daily_counts(
        inputs.strict(spark, data_dir), counters.VERIFIED
    )


def hater_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one- and two-star reviews per day and customer."""
    return counters.compute_daily_counts(
        inputs.strict(spark, data_dir), counters.LOW_RATER
    )


def backer_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count four- and five-star reviews per day and customer."""
    return counters.compute_daily_counts(
        inputs.strict(spark, data_dir), counters.HIGH_RATER
    )
