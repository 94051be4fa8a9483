"""ETL job that loads a review export into the nine serving tables.

A load overwrites the three summary tables, upserts the two review tables and overwrites the dates it
contains in the four counter tables. An export must therefore include all reviews for each date it covers.

Each table commits a load atomically and records its sequence number. Rerunning an interrupted job
processes only the remaining tables, and rerunning a completed job is a no-op.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewmill.operators import summaries
from reviewmill.operators.cleaning import lenient_rows, strict_rows, type_reviews
from reviewmill.operators.counters import (
    COUNTERS,
    Counter,
    aggregate_counters,
    select_counter,
)
from reviewmill.scale.compression import HIGH_COMPRESSION_OPTIONS
from reviewmill.scale.parallel import run_concurrently
from reviewmill.scale.scratch import ScratchDir
from reviewmill.sources import csv_files, csv_records, datasets
from reviewmill.storage.layouts import DEFAULT_BUCKETS, DEFAULT_PERIOD
from reviewmill.storage.tables import Table
from reviewmill.storage.warehouse import (
    ALL_TABLES,
    COUNTER_TABLES,
    REVIEW_TABLES,
    Warehouse,
)

log = logging.getLogger(__name__)

# "csv": a CSV file or a directory of CSV files. "deliveries": Parquet with the file_name and content of one CSV
# file per row. "parquet": Parquet with the seven review columns as strings.
SOURCE_FORMATS = ("csv", "deliveries", "parquet")

SUMMARIES = {
    "product_reviews": summaries.product_review_stats,
    "customer_reviews": summaries.customer_verified_totals,
    "monthly_product_trends": summaries.product_month_trends,
}


def run_etl(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    tables: Sequence[str] = ALL_TABLES,
    buckets: int = DEFAULT_BUCKETS,
    period: str = DEFAULT_PERIOD,
) -> Warehouse:
    """Load the export at ``source`` into the warehouse at ``output``, creating any missing tables.

    If the source files match those of the latest load, that load is resumed. Otherwise a new load
    starts, with a higher sequence number than any stored load.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"source_format must be one of {', '.join(SOURCE_FORMATS)}, not {source_format!r}"
        )
    warehouse = Warehouse(spark, output, buckets, period)
    listing_df = datasets.list_files(spark, source)
    load_seq = warehouse.begin_load(datasets.fingerprint(listing_df))
    if source_format == "csv":
        load_files(
            csv_files.read_records_from_listing(listing_df, source),
            warehouse,
            load_seq,
            tables,
        )
    elif source_format == "deliveries":
        files_df = datasets.read_with_schema(spark, source, "review_files").select(
            "file_name", "content"
        )
        load_files(csv_records.split_files(files_df), warehouse, load_seq, tables)
    else:
        load_export(
            datasets.read_with_schema(spark, source, "raw_reviews"),
            warehouse,
            load_seq,
            tables,
        )
    return warehouse


def load_files(
    records: DataFrame,
    warehouse: Warehouse,
    load_seq: int,
    tables: Sequence[str] = ALL_TABLES,
) -> None:
    """Load CSV records and report files with a missing header column or an unterminated quote.

    The files are parsed, cast and materialized once. Each table then reads only the columns it needs.
    """
    pending_tables = _prepare_pending_tables(warehouse, load_seq, tables)
    if not pending_tables:
        return
    if set(pending_tables).isdisjoint(REVIEW_TABLES):
        records = records.drop("review_body")
    with ScratchDir(warehouse.spark) as scratch:
        typed_df = scratch.keep(type_reviews(records), **HIGH_COMPRESSION_OPTIONS)
        _report_rejected_files(
            csv_records.find_incomplete_files(typed_df), warehouse, load_seq
        )
        _load_typed(
            csv_records.extract_reviews(typed_df), warehouse, load_seq, pending_tables
        )


def load_export(
    export_df: DataFrame,
    warehouse: Warehouse,
    load_seq: int,
    tables: Sequence[str] = ALL_TABLES,
) -> None:
    """Load a columnar export. If several tables need it, it is cast once and materialized."""
    pending_tables = _prepare_pending_tables(warehouse, load_seq, tables)
    typed_df = type_reviews(export_df)
    if set(pending_tables).isdisjoint(REVIEW_TABLES):
        typed_df = typed_df.drop("review_body")
    with ScratchDir(warehouse.spark) as scratch:
        is_reused = len(pending_tables) > 1 and not set(pending_tables) <= set(
            COUNTER_TABLES
        )
        _load_typed(
            (
                scratch.keep(typed_df, **HIGH_COMPRESSION_OPTIONS)
                if is_reused
                else typed_df
            ),
            warehouse,
            load_seq,
            pending_tables,
        )


def _prepare_pending_tables(
    warehouse: Warehouse, load_seq: int, tables: Sequence[str]
) -> list[str]:
    """Create any missing tables and return the names of those that still need this load."""
    for name in tables:
        warehouse.tables[name].create()
    pending_tables = [
        name for name in tables if warehouse.tables[name].needs_load(load_seq)
    ]
    log.info("load %d: writing %s", load_seq, ", ".join(pending_tables) or "nothing")
    return pending_tables


def _report_rejected_files(
    incomplete_df: DataFrame, warehouse: Warehouse, load_seq: int
) -> None:
    _load_table(warehouse.rejected_files, incomplete_df, load_seq)
    if count := warehouse.rejected_files.read().count():
        log.warning(
            "incomplete files left out: %d, see %s",
            count,
            warehouse.rejected_files.folder.path,
        )


def _load_typed(
    typed_df: DataFrame, warehouse: Warehouse, load_seq: int, tables: Sequence[str]
) -> None:
    strict = strict_rows(typed_df)
    load_tasks = []
    if counters := [counter for counter in COUNTERS if counter.table in tables]:
        load_tasks.append(
            partial(_load_counters, strict, warehouse, counters, load_seq)
        )
    for name in tables:
        if name in SUMMARIES:
            load_tasks.append(
                partial(
                    _load_table,
                    warehouse.tables[name],
                    SUMMARIES[name](lenient_rows(typed_df)),
                    load_seq,
                )
            )
        elif name in REVIEW_TABLES:
            load_tasks.append(
                partial(_load_table, warehouse.tables[name], strict, load_seq)
            )
    run_concurrently(warehouse.spark, load_tasks)


def _load_counters(
    strict: DataFrame, warehouse: Warehouse, counters: Sequence[Counter], load_seq: int
) -> None:
    """Load the counter tables from a shared aggregate that is computed once."""

    def load_counter(counter: Counter, counts_df: DataFrame) -> None:
        _load_table(
            warehouse.counters[counter], select_counter(counts_df, counter), load_seq
        )

    counts_df = aggregate_counters(strict, counters)
    with ScratchDir(warehouse.spark) as scratch:
        materialized_df = scratch.keep(counts_df)
        run_concurrently(
            warehouse.spark,
            [partial(load_counter, counter, materialized_df) for counter in counters],
        )


def _load_table(table: Table, rows: DataFrame, load_seq: int) -> None:
    table.load(rows.withColumn("load_seq", lit(load_seq)), load_seq)
    table.purge()
