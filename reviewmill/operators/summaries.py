"""The three summary collections, aggregated from leniently cleaned rows without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, month, year


def product_review_stats(lenient: DataFrame) -> DataFrame:
    """Return the review count and mean of parseable ratings per product."""
    return lenient.groupBy("product_id").agg(
        count("*").alias("total_reviews"), avg("star_rating").alias("avg_rating")
    )


def customer_verified_totals(lenient: DataFrame) -> DataFrame:
    """Count reviews per customer. Unknown customers are grouped under a null id."""
    return lenient.groupBy("customer_id").agg(count("*").alias("verified_review_count"))


def product_month_trends(lenient: DataFrame) -> DataFrame:
    """Count reviews per product and calendar month. Undated reviews are grouped under a null year and month."""
    year_month = year("review_date").alias("year"), month("review_date").alias("month")
    return lenient.groupBy("product_id", *year_month).agg(
        count("*").alias("monthly_review_count")
    )
