"""Input readers and scratch output helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs.etl import load_export
from reviewmill.jobs.loads import FIRST_LOAD_SEQ, with_first_load_seq
from reviewmill.operators import counters, keyed, requests
from reviewmill.operators.cleaning import clean_lenient, clean_strict
from reviewmill.scale.scratch import ScratchDir, materialize
from reviewmill.sources.datasets import read_dataset
from reviewmill.storage.warehouse import Warehouse


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw review export, with all columns as strings."""
    return read_dataset(spark, data_dir, "raw_reviews")


def strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and apply the strict cleaning profile."""
    return clean_strict(export(spark, data_dir))


def read_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and apply the lenient cleaning profile."""
    return clean_lenient(export(spark, data_dir))


def read_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's strict rows, tagged with the initial load's sequence number."""
    return with_first_load_seq(strict(spark, data_dir))


def read_by_product_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-product table rows for reports that do not need review text."""
    return keyed.deduplicate_without_text(strict(spark, data_dir), keyed.BY_PRODUCT)


def read_by_customer_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-customer table rows for reports that do not need review text."""
    return keyed.deduplicate_without_text(
        keyed.filter_known_customers(strict(spark, data_dir)), keyed.BY_CUSTOMER
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental updates, with review columns as raw strings."""
    return read_dataset(spark, data_dir, "review_updates")


def read_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full-day reloads, with review columns as raw strings."""
    return read_dataset(spark, data_dir, "review_reloads")


def read_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reporting periods."""
    return read_dataset(spark, data_dir, "report_periods")


def read_response_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full response size for every request that can be served from the export."""
    strict_df = materialize(strict(spark, data_dir).drop("review_body"))
    by_product = keyed.reviews_by_product(strict_df, up_to="review_date")
    by_customer = keyed.reviews_by_customer(strict_df, up_to="product_id")
    return requests.compute_response_sizes(
        by_product, by_customer, counters.compute_all_counters(strict_df)
    )


def new_output_path(spark: SparkSession) -> str:
    """Return the path for a new scratch directory that is kept until the application exits."""
    return ScratchDir(spark).child("output").path


def build_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a warehouse and load the export into the given tables."""
    warehouse = Warehouse(spark, new_output_path(spark))
    load_export(export(spark, data_dir), warehouse, FIRST_LOAD_SEQ, tables)
    return warehouse
