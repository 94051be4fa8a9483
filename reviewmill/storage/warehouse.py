"""The nine served tables: three summary collections, two keyed review tables and four daily counters."""

import datetime
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, explode, lit

from reviewmill.columns import build_strict_schema
from reviewmill.operators import keyed
from reviewmill.operators.counters import COUNTER_KEY, COUNTERS, Counter
from reviewmill.scale.folders import Folder
from reviewmill.storage.layouts import (
    DEFAULT_BUCKETS,
    DEFAULT_PERIOD,
    DatePartitionLayout,
    HashBucketLayout,
)
from reviewmill.storage.merging import CounterTable, UpsertTable
from reviewmill.storage.tables import Table

COLLECTIONS = ("product_reviews", "customer_reviews", "monthly_product_trends")
REVIEW_TABLES = ("reviews_by_product", "reviews_by_customer")
COUNTER_TABLES = tuple(counter.table for counter in COUNTERS)
SERVING_TABLES = REVIEW_TABLES + COUNTER_TABLES
ALL_TABLES = COLLECTIONS + SERVING_TABLES

COUNT_COLUMNS = (
    "total_reviews",
    "verified_review_count",
    "monthly_review_count",
    "review_count",
)


def create_review_table(
    spark: SparkSession,
    path: str,
    spec: keyed.DedupSpec,
    order: tuple[str, ...] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> UpsertTable:
    """Build an upsert table with the strict schema plus ``load_seq``, looked up by the first key column."""
    schema = f"{build_strict_schema(*spec.key, *spec.precedence)}, load_seq int"
    return UpsertTable(
        spark,
        path,
        schema,
        HashBucketLayout(spec.key[0], order, buckets),
        spec.across_loads(),
    )


class Warehouse:
    """The served tables under one root folder, each in a subfolder named after the table.

    ``rejected_files`` lists the files rejected by the latest CSV load, and the ``loads`` folder records
    the source each run was started with. ``buckets`` and ``period`` set the partition grain of new
    hash-bucketed and date-partitioned tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = DEFAULT_BUCKETS,
        period: str = DEFAULT_PERIOD,
    ):
        self.spark = spark
        root = root.rstrip("/")
        self.product_reviews = Table(
            spark,
            f"{root}/product_reviews",
            "product_id string, total_reviews bigint, avg_rating double",
            HashBucketLayout("product_id", grain=buckets),
        )
        self.customer_reviews = Table(
            spark,
            f"{root}/customer_reviews",
            "customer_id int, verified_review_count bigint",
            HashBucketLayout("customer_id", grain=buckets),
        )
        self.monthly_product_trends = Table(
            spark,
            f"{root}/monthly_product_trends",
            "product_id string, year int, month int, monthly_review_count bigint",
            HashBucketLayout("product_id", ("year", "month"), buckets),
        )
        self.reviews_by_product = create_review_table(
            spark,
            f"{root}/reviews_by_product",
            keyed.BY_PRODUCT,
            keyed.PRODUCT_REVIEW_ORDER,
            buckets,
        )
        self.reviews_by_customer = create_review_table(
            spark,
            f"{root}/reviews_by_customer",
            keyed.BY_CUSTOMER,
            keyed.CUSTOMER_REVIEW_ORDER,
            buckets,
        )
        self.counters = {
            counter: _create_counter_table(spark, root, counter, period)
            for counter in COUNTERS
        }
        self.rejected_files = Table(
            spark,
            f"{root}/rejected_files",
            "file_name string, missing_columns string, unclosed_quote boolean",
            HashBucketLayout("file_name", grain=1),
        )
        self.tables: dict[str, Table] = {
            name: getattr(self, name) for name in COLLECTIONS + REVIEW_TABLES
        }
        self.tables.update(
            {counter.table: table for counter, table in self.counters.items()}
        )
        self._loads = Folder(spark, f"{root}/loads")

    def begin_load(self, fingerprint: str) -> int:
        """Return the latest load id if its source fingerprint matches; otherwise register and return the next id."""
        load_markers = self._loads.names()
        load_ids = [int(name.partition("-")[0]) for name in load_markers]
        latest_id = max(
            *load_ids, *(table.last_load() for table in self.tables.values())
        )
        if f"{latest_id}-{fingerprint}" in load_markers:
            return latest_id
        self._loads.mark(f"{latest_id + 1}-{fingerprint}")
        return latest_id + 1

    def purge(self) -> list[str]:
        """Delete the old versions written by this run, and return the paths of those left by earlier runs."""
        return [
            path
            for table in (*self.tables.values(), self.rejected_files)
            for path in table.purge()
        ]

    def stored_rows(self, table_names: Sequence[str]) -> DataFrame:
        """Union the rows of the given tables, tagged by ``table_name``; missing columns are null."""
        return union_with_tag(
            {name: self.tables[name].read() for name in table_names}, "table_name"
        )

    def stored_counters(
        self,
        dates_by_counter: Mapping[Counter, Collection[datetime.date]] | None = None,
    ) -> DataFrame:
        """Union the four counters, optionally filtered by date, tagged by ``counter``; the unused id column is null."""
        counter_dfs = {
            counter.name: (
                table.read()
                if dates_by_counter is None
                else table.find(*dates_by_counter[counter])
            )
            for counter, table in self.counters.items()
        }
        return union_with_tag(counter_dfs, "counter").select(
            *COUNTER_KEY, "review_count", "load_seq"
        )

    def figures(self) -> DataFrame:
        """Return each table's row count, total reviews represented and number of distinct lookup keys."""
        lookup_counts = union_with_tag(
            {name: _read_lookup_counts(table) for name, table in self.tables.items()},
            "table_name",
        )
        table_names = explode(lit(list(self.tables))).alias("table_name")
        all_tables = self.spark.range(1, numPartitions=1).select(table_names)
        return (
            lookup_counts.unionByName(all_tables, allowMissingColumns=True)
            .groupBy("table_name")
            .agg(
                count("reviews").alias("row_count"),
                coalesce(F.sum("reviews"), lit(0)).alias("review_total"),
                count_distinct("lookup_key").alias("lookup_keys"),
            )
        )


def union_with_tag(dfs: dict[str, DataFrame], tag_column: str) -> DataFrame:
    """Union the DataFrames, recording each one's name in ``tag_column``; missing columns are null."""
    tagged_dfs = (
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def _create_counter_table(
    spark: SparkSession, root: str, counter: Counter, period: str
) -> CounterTable:
    schema = f"{build_strict_schema('review_date', counter.id_column)}, review_count bigint, load_seq int"
    return CounterTable(
        spark,
        f"{root}/{counter.table}",
        schema,
        DatePartitionLayout("review_date", counter.order, period),
    )


def _read_lookup_counts(table: Table) -> DataFrame:
    count_expr = next((name for name in table.columns if name in COUNT_COLUMNS), "1L")
    return table.read().selectExpr(
        f"string({table.layout.lookup}) AS lookup_key", f"{count_expr} AS reviews"
    )
