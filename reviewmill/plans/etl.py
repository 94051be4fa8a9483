"""End-to-end ETL jobs from an export to warehouse tables. Each returns the resulting rows or table statistics."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from reviewmill.jobs import deletions, etl
from reviewmill.jobs.exports import publish_tables
from reviewmill.jobs.loads import FIRST_LOAD_SEQ, iter_loads
from reviewmill.plans import inputs
from reviewmill.scale.scratch import ScratchDir, materialize
from reviewmill.sources import csv_files
from reviewmill.sources.datasets import dataset_path
from reviewmill.storage.warehouse import (
    ALL_TABLES,
    COLLECTIONS,
    COUNT_COLUMNS,
    REVIEW_TABLES,
    SERVING_TABLES,
    Warehouse,
    union_with_tag,
)

# Default customer IDs to erase.
ERASED_CUSTOMERS = (10000008,)


def summary_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, as CSV files, into the three summary collections and return their rows."""
    stored_df = _run_from_csv(spark, data_dir, COLLECTIONS)
    review_count = coalesce(
        "total_reviews", "verified_review_count", "monthly_review_count"
    ).alias("review_count")
    return stored_df.select(
        "table_name",
        "product_id",
        "customer_id",
        "year",
        "month",
        review_count,
        "avg_rating",
    )


def serving_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, as CSV files, into the review tables and counters and return their rows."""
    return _run_from_csv(spark, data_dir, SERVING_TABLES).select(
        "table_name",
        "product_id",
        "customer_id",
        "review_date",
        "star_rating",
        "review_id",
        "review_body",
        "verified_purchase",
        "review_count",
    )


def full_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into all nine tables and report their sizes."""
    source_path = dataset_path(data_dir, "review_files")
    return etl.run_etl(
        spark, source_path, inputs.new_output_path(spark), "deliveries"
    ).figures()


def full_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes after a partial run that writes four tables, and again after a restart."""
    source_path = dataset_path(data_dir, "raw_reviews")
    output_path = inputs.new_output_path(spark)
    tables_by_phase = {
        "stopped": (*COLLECTIONS, "reviews_by_product"),
        "finished": ALL_TABLES,
    }
    reports = []
    for phase, tables in tables_by_phase.items():
        stats_df = etl.run_etl(
            spark, source_path, output_path, "parquet", tables
        ).figures()
        reports.append(stats_df.select(lit(phase).alias("phase"), "*"))
    return reduce(DataFrame.unionByName, reports)


def full_etl_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes after the initial load and after each full-day reload."""
    warehouse = Warehouse(spark, inputs.new_output_path(spark))
    reports = []
    for load_seq, export_df in _read_all_exports(spark, data_dir):
        etl.load_export(export_df, warehouse, load_seq)
        reports.append(
            materialize(
                warehouse.figures().select(lit(load_seq).alias("load_seq"), "*")
            )
        )
    return reduce(DataFrame.unionByName, reports)


def publish_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine tables after each load and return the final rows visible to external clients."""
    warehouse = Warehouse(spark, inputs.new_output_path(spark))
    publish_root = inputs.new_output_path(spark)
    for load_seq, export_df in _read_all_exports(spark, data_dir):
        etl.load_export(export_df, warehouse, load_seq)
        published_tables = publish_tables(
            warehouse, {name: f"{publish_root}/{name}" for name in ALL_TABLES}
        )
    return _to_common_schema(union_with_tag(published_tables, "table_name"))


def delete_withdrawn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each full-day reload, deleting reviews no longer present for those days, and return both review tables."""
    warehouse = inputs.build_warehouse(spark, data_dir, *REVIEW_TABLES)
    for load_seq, export_df in iter_loads(inputs.read_reloads(spark, data_dir)):
        deletions.sync_full_days(export_df, warehouse, load_seq)
    review_columns = [
        "review_id",
        "product_id",
        "star_rating",
        "customer_id",
        "review_date",
        "review_body",
    ]
    return warehouse.stored_rows(REVIEW_TABLES).select(
        "table_name", *review_columns, "verified_purchase", "load_seq"
    )


def erase_customers_job(
    spark: SparkSession, data_dir: str, customers: Sequence[int] = ERASED_CUSTOMERS
) -> DataFrame:
    """Erase the given customers and their contributions to product aggregates, and return all nine tables."""
    warehouse = inputs.build_warehouse(spark, data_dir, *ALL_TABLES)
    customer_ids_df = spark.createDataFrame(
        pa.table({"customer_id": pa.array(customers, pa.int64())})
    )
    deletions.erase_customers(
        customer_ids_df, inputs.export(spark, data_dir), warehouse
    )
    return _to_common_schema(warehouse.stored_rows(ALL_TABLES))


def _read_all_exports(
    spark: SparkSession, data_dir: str
) -> list[tuple[int, DataFrame]]:
    return [
        (FIRST_LOAD_SEQ, inputs.export(spark, data_dir)),
        *iter_loads(inputs.read_reloads(spark, data_dir)),
    ]


def _to_common_schema(rows: DataFrame) -> DataFrame:
    """Project rows from all nine tables onto a common schema, coalescing their count columns into `review_count`."""
    key_columns = [
        "product_id",
        "customer_id",
        "review_date",
        "star_rating",
        "review_id",
        "year",
        "month",
    ]
    review_count = coalesce(*COUNT_COLUMNS).alias("review_count")
    return rows.select(
        "table_name",
        *key_columns,
        "review_body",
        "verified_purchase",
        review_count,
        "avg_rating",
    )


def _run_from_csv(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    with ScratchDir(spark) as scratch:
        csv_path = f"{scratch.path}/export"
        csv_files.write_export(inputs.export(spark, data_dir), csv_path)
        return etl.run_etl(
            spark, csv_path, inputs.new_output_path(spark), "csv", tables
        ).stored_rows(tables)
