"""Reports on products, customers and review volume."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs.exports import export_product_documents
from reviewmill.operators import reports, summaries
from reviewmill.plans import inputs


def review_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review volume, ratings and distinct customers and products by day, month, year and overall."""
    return reports.build_volume_rollup(inputs.strict(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's star distribution, average rating, reviewer count and peak day."""
    return reports.build_product_scorecard(
        inputs.read_by_product_without_text(spark, data_dir)
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's verified, low-rating and high-rating counts and longest streak of active days."""
    return reports.build_customer_scorecard(
        inputs.read_by_customer_without_text(spark, data_dir)
    )


def product_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly product trends with month-over-month growth, running total and share of monthly volume."""
    return reports.compute_monthly_growth(
        summaries.product_month_trends(inputs.read_lenient(spark, data_dir))
    )


def low_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a product's low ratings spike relative to the previous four weeks."""
    return reports.detect_low_rating_bursts(inputs.strict(spark, data_dir))


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per product with its totals, monthly counts and latest reviews."""
    return export_product_documents(
        inputs.export(spark, data_dir), inputs.new_output_path(spark)
    )
