"""Spree detection: sessionizing each customer's low ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lag, when

from reviewmill.functions.values import is_low
from reviewmill.operators.keyed import filter_known_customers
from reviewmill.scale.joins import salted_join

MAX_GAP_DAYS = 3
MIN_LOW_REVIEWS = 3
LOW_RATING_COLUMNS = ("customer_id", "review_date", "review_id", "product_id")


def low_ratings(strict_df: DataFrame) -> DataFrame:
    """Return one- and two-star reviews by known customers, with the columns needed for spree detection."""
    return (
        filter_known_customers(strict_df).filter(is_low()).select(*LOW_RATING_COLUMNS)
    )


def detect_sprees(ratings: DataFrame) -> DataFrame:
    """Find sessions of ``low_ratings`` with gaps of at most three days and at least three reviews.

    Sessions are built from each customer's distinct dates. A session window would instead sort all
    rows of a high-volume customer in one task.
    """
    day_key = ["customer_id", "review_date"]
    customer_window = Window.partitionBy("customer_id").orderBy("review_date")
    within_gap = (
        datediff("review_date", lag("review_date").over(customer_window))
        <= MAX_GAP_DAYS
    )
    session_starts = (
        ratings.select(day_key)
        .distinct()
        .withColumn("start", when(within_gap, None).otherwise(col("review_date")))
    )
    session_days = session_starts.select(
        *day_key, F.max("start").over(customer_window).alias("first_date")
    )

    session_stats = (
        salted_join(ratings, session_days, day_key, spread=LOW_RATING_COLUMNS)
        .groupBy("customer_id", "first_date")
        .agg(
            F.max("review_date").alias("last_date"),
            count_distinct("review_date", "review_id").alias("low_reviews"),
            count_distinct("product_id").alias("products"),
        )
    )
    return session_stats.filter(col("low_reviews") >= MIN_LOW_REVIEWS)
