"""Apply incremental loads to stored tables. ``updates_df`` contains raw reviews with a ``load_seq`` column."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from reviewmill.columns import build_strict_schema
from reviewmill.operators.changes import METRIC_INPUT_COLUMNS, compute_product_deltas
from reviewmill.operators.cleaning import clean_strict
from reviewmill.operators.keyed import BY_REVIEW, DedupSpec, deduplicate
from reviewmill.scale.scratch import ScratchDir, materialize
from reviewmill.storage.layouts import HashBucketLayout
from reviewmill.storage.merging import UpsertTable, SummingTable

# Sequence number of the initial full load, which precedes all incremental loads.
FIRST_LOAD_SEQ = 0


def get_load_seqs(df: DataFrame) -> list[int]:
    """Return the distinct ``load_seq`` values in ascending order."""
    return sorted(row.load_seq for row in df.select("load_seq").distinct().collect())


def iter_loads(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the sequence number and rows of each load, oldest first."""
    for load_seq in get_load_seqs(df):
        yield load_seq, df.filter(col("load_seq") == load_seq)


def with_first_load_seq(df: DataFrame) -> DataFrame:
    """Set the ``load_seq`` column to ``FIRST_LOAD_SEQ``."""
    return df.withColumn("load_seq", lit(FIRST_LOAD_SEQ))


def merge_loads(table: UpsertTable, updates_df: DataFrame) -> None:
    """Apply strict cleaning and upsert each load in order, including loads older than the table's latest."""
    with ScratchDir(table.spark) as scratch:
        for load_seq, load_df in iter_loads(scratch.keep(clean_strict(updates_df))):
            table.load(load_df, load_seq)
            table.purge()


class IncrementalProductStats:
    """Incrementally maintain each product's verified review count and average rating as reviews change.

    Two tables are stored under ``path``: the metric inputs from the current version of each review, and
    the per-product aggregates, which are updated with each load's deltas.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.reviews = UpsertTable(
            spark,
            f"{path}/current_reviews",
            f"{build_strict_schema('review_id', *METRIC_INPUT_COLUMNS)}, load_seq int",
            HashBucketLayout("review_id"),
            DedupSpec(BY_REVIEW.key, METRIC_INPUT_COLUMNS).across_loads(),
        )
        self.figures = SummingTable(
            spark,
            f"{path}/product_figures",
            "product_id string, total_reviews bigint, rating_sum bigint",
            HashBucketLayout("product_id"),
            key=["product_id"],
        )

    def read(self) -> DataFrame:
        """Return the current stats. A product with no verified reviews left has a count of 0 and a null average."""
        return _with_avg_rating(self.figures.read())

    def start(self, export_df: DataFrame) -> DataFrame:
        """Run the initial load and return the stats for all products, tagged with its ``load_seq``."""
        self.reviews.load(
            with_first_load_seq(deduplicate(clean_strict(export_df), BY_REVIEW)),
            FIRST_LOAD_SEQ,
        )
        per_product = (
            self.reviews.read().filter("verified_purchase").groupBy("product_id")
        )
        totals_df = per_product.agg(
            count("*").alias("total_reviews"), F.sum("star_rating").alias("rating_sum")
        )
        self.figures.load(totals_df, FIRST_LOAD_SEQ)
        return materialize(
            self.read().select(lit(FIRST_LOAD_SEQ).alias("load_seq"), "*")
        )

    def refresh(self, updates_df: DataFrame) -> DataFrame:
        """Apply pending loads and return, for each load, the stats of the products it changed.

        The stored reviews are read once for all loads. They are updated last, so a retry after a
        failure computes the same deltas and applies only the missing ones. An out-of-order load
        raises ``ValueError`` before anything is changed.
        """
        last_load_seq = self.reviews.last_load()
        pending_seqs = [
            seq
            for seq in get_load_seqs(updates_df)
            if self.figures.needs_load(seq) or seq > last_load_seq
        ]
        strict_df = clean_strict(updates_df.filter(col("load_seq").isin(pending_seqs)))
        with ScratchDir(self.reviews.spark) as scratch:
            deltas_df = scratch.keep(
                compute_product_deltas(self.reviews.read(), strict_df)
            )
            changed_stats_df = materialize(self._after_each(deltas_df))
            for load_seq in pending_seqs:
                self.figures.load(
                    deltas_df.filter(col("load_seq") == load_seq), load_seq
                )
        if pending_seqs:
            self.reviews.load(
                deduplicate(strict_df, BY_REVIEW.across_loads()), pending_seqs[-1]
            )
        self.reviews.purge()
        self.figures.purge()
        return changed_stats_df

    def _after_each(self, deltas_df: DataFrame) -> DataFrame:
        """Compute the stats after each load: stored totals, minus deltas already applied, plus cumulative deltas."""
        product_window = Window.partitionBy("product_id")
        is_applied = col("load_seq") <= self.figures.last_load()
        running_totals = {
            name: F.sum(name).over(product_window.orderBy("load_seq"))
            - F.sum(when(is_applied, col(name)).otherwise(0)).over(product_window)
            for name in ("total_reviews", "rating_sum")
        }
        combined_df = deltas_df.unionByName(
            self.figures.read(), allowMissingColumns=True
        )
        return _with_avg_rating(
            combined_df.withColumns(running_totals).dropna(subset="load_seq")
        )


def _with_avg_rating(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "avg_rating", try_divide("rating_sum", "total_reviews")
    ).drop("rating_sum")
