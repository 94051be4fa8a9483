"""Lookups by product or customer ID. Each loads the table it needs and then queries it."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs import serving
from reviewmill.plans.inputs import build_warehouse

# Default lookup parameters.
PRODUCT_ID = "P000000069"
STAR_RATING = 5
CUSTOMER_ID = 10000008


def lookup_product(
    spark: SparkSession, data_dir: str, product_id: str = PRODUCT_ID
) -> DataFrame:
    """Return all reviews of a product in serving order."""
    return serving.product_reviews(
        build_warehouse(spark, data_dir, "reviews_by_product"), product_id
    )


def lookup_product_star(
    spark: SparkSession,
    data_dir: str,
    product_id: str = PRODUCT_ID,
    star_rating: int = STAR_RATING,
) -> DataFrame:
    """Return a product's reviews with the given star rating."""
    return serving.product_reviews(
        build_warehouse(spark, data_dir, "reviews_by_product"), product_id, star_rating
    )


def lookup_customer(
    spark: SparkSession, data_dir: str, customer_id: int = CUSTOMER_ID
) -> DataFrame:
    """Return all reviews by a customer, newest first."""
    return serving.customer_reviews(
        build_warehouse(spark, data_dir, "reviews_by_customer"), customer_id
    )


def lookup_product_stats(
    spark: SparkSession, data_dir: str, product_id: str = PRODUCT_ID
) -> DataFrame:
    """Return a product's verified review count and average rating."""
    return serving.product_stats(
        build_warehouse(spark, data_dir, "product_reviews"), product_id
    )


def lookup_customer_total(
    spark: SparkSession, data_dir: str, customer_id: int = CUSTOMER_ID
) -> DataFrame:
    """Return a customer's verified review count."""
    return serving.customer_total(
        build_warehouse(spark, data_dir, "customer_reviews"), customer_id
    )


def lookup_product_trend(
    spark: SparkSession, data_dir: str, product_id: str = PRODUCT_ID
) -> DataFrame:
    """Return a product's monthly review counts in chronological order."""
    return serving.product_trend(
        build_warehouse(spark, data_dir, "monthly_product_trends"), product_id
    )
