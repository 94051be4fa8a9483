"""Queries that merge incremental updates and reloads into stored tables and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs.etl import load_export
from reviewmill.jobs.loads import (
    FIRST_LOAD_SEQ,
    IncrementalProductStats,
    iter_loads,
    merge_loads,
)
from reviewmill.operators import changes
from reviewmill.operators.cleaning import clean_strict
from reviewmill.operators.keyed import BY_REVIEW
from reviewmill.plans import inputs
from reviewmill.storage.warehouse import COUNTER_TABLES, create_review_table


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental updates into the by-product table and return its rows."""
    table = inputs.build_warehouse(
        spark, data_dir, "reviews_by_product"
    ).reviews_by_product
    merge_loads(table, inputs.read_updates(spark, data_dir))
    return table.read()


def upsert_customer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental updates into the by-customer table and return its rows."""
    table = inputs.build_warehouse(
        spark, data_dir, "reviews_by_customer"
    ).reviews_by_customer
    merge_loads(table, inputs.read_updates(spark, data_dir))
    return table.read()


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review by upserting into a table keyed only on review ID."""
    table = create_review_table(spark, inputs.new_output_path(spark), BY_REVIEW)
    first_load = inputs.read_first_load(spark, data_dir)
    table.load(first_load, FIRST_LOAD_SEQ)
    merge_loads(table, inputs.read_updates(spark, data_dir))
    return table.read().select(first_load.columns)


def reload_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the days covered by each reload and return the four stored counters."""
    warehouse = inputs.build_warehouse(spark, data_dir, *COUNTER_TABLES)
    for load_seq, export in iter_loads(inputs.read_reloads(spark, data_dir)):
        load_export(export, warehouse, load_seq, COUNTER_TABLES)
    return warehouse.stored_counters()


def refresh_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review count and average rating of the products changed by each load."""
    product_stats = IncrementalProductStats(spark, inputs.new_output_path(spark))
    initial_stats = product_stats.start(inputs.export(spark, data_dir))
    return initial_stats.unionByName(
        product_stats.refresh(inputs.read_updates(spark, data_dir))
    )


def stale_counter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale rows to delete from a counter store whose key includes the count."""
    return changes.find_stale_counter_rows(
        inputs.read_first_load(spark, data_dir),
        clean_strict(inputs.read_reloads(spark, data_dir)),
    )


def withdrawn_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that are still served but are missing from the latest export for their date."""
    return changes.find_withdrawn_reviews(
        inputs.read_first_load(spark, data_dir), inputs.read_reloads(spark, data_dir)
    )


def stale_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale versions left in the two review tables by updates to key columns."""
    return changes.find_stale_review_rows(
        inputs.read_first_load(spark, data_dir).unionByName(
            _read_clean_updates(spark, data_dir)
        )
    )


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, superseded, inserted, updated, unchanged and late-arriving rows per load."""
    return changes.summarize_load_changes(
        inputs.strict(spark, data_dir), inputs.read_updates(spark, data_dir)
    )


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review with the range of loads in which it was current (SCD Type 2)."""
    return changes.build_version_history(
        inputs.read_first_load(spark, data_dir), _read_clean_updates(spark, data_dir)
    )


def _read_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_strict(inputs.read_updates(spark, data_dir).drop("received_at"))
