"""Streaming detection of low-rating sprees."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from reviewmill.columns import build_strict_schema
from reviewmill.functions.dates import date_literal
from reviewmill.operators.cleaning import clean_strict
from reviewmill.operators.sprees import (
    LOW_RATING_COLUMNS,
    MAX_GAP_DAYS,
    MIN_LOW_REVIEWS,
    low_ratings,
    detect_sprees,
)
from reviewmill.scale.joins import prefilter
from reviewmill.scale.scratch import ScratchDir
from reviewmill.storage.layouts import DEFAULT_PERIOD, DatePartitionLayout
from reviewmill.storage.merging import AppendOnlyTable
from reviewmill.storage.tables import Table
from reviewmill.streaming.base import StreamJob

# A run too short to qualify as a spree lies within this many days of any rating that extends it.
SHORT_RUN_DAYS = MAX_GAP_DAYS * (MIN_LOW_REVIEWS - 1)


class HaterSpreeJob(StreamJob):
    """Detects low-rating sprees, including ongoing ones, in a stream of raw reviews.

    A late row can merge two sprees of any age, so all low ratings are retained. They are stored in a
    date-partitioned table rather than per-customer state, which spreads a hot customer across many tasks.
    Each batch reads only the dates near its own rows or within affected sprees, then replaces those sprees.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        super().__init__(spark, path)
        self.ratings = AppendOnlyTable(
            spark,
            f"{path}/low_ratings",
            build_strict_schema(*LOW_RATING_COLUMNS),
            DatePartitionLayout("review_date", ("customer_id",), period),
        )
        self.table = Table(
            spark,
            f"{path}/sprees",
            "customer_id int, first_date date, last_date date, low_reviews bigint, products bigint",
            DatePartitionLayout("last_date", ("customer_id",), period),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return low_ratings(clean_strict(stream_df)).writeStream.foreachBatch(
            self._update
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.load(batch_df, batch_id)
        with ScratchDir(self.spark) as scratch:
            rating_dates_df = scratch.keep(
                batch_df.select("customer_id", "review_date").distinct()
            )
            nearby_dates = _collect_covered_dates(
                rating_dates_df.select(
                    *(
                        date_add("review_date", sign * SHORT_RUN_DAYS)
                        for sign in (-1, 1)
                    )
                )
            )
            if nearby_dates:
                affected_df = scratch.keep(
                    _filter_affected_runs(
                        rating_dates_df,
                        self.table.between(min(nearby_dates), datetime.date.max),
                    )
                )
                history_df = self.ratings.find(
                    *nearby_dates
                    | _collect_covered_dates(
                        affected_df.select("first_date", "last_date")
                    )
                )
                sprees_df = detect_sprees(
                    scratch.keep(
                        prefilter(history_df, rating_dates_df.select("customer_id"))
                    )
                )
                # Runs unaffected by this batch may have been only partially read, so leave them unchanged.
                updated_df = scratch.keep(
                    _filter_affected_runs(rating_dates_df, sprees_df)
                )
                self.table.replace_rows(
                    affected_df.select("customer_id", "last_date"), updated_df, batch_id
                )
        self.ratings.purge()
        self.table.purge()


def _filter_affected_runs(rating_dates_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the runs that contain, or are extended by, one of the customer's dates in ``rating_dates_df``."""
    date_bounds = date_sub("first_date", MAX_GAP_DAYS), date_add(
        "last_date", MAX_GAP_DAYS
    )
    join_condition = (col("customer_id") == col("rater")) & col("review_date").between(
        *date_bounds
    )
    return runs_df.join(
        rating_dates_df.withColumnRenamed("customer_id", "rater"),
        join_condition,
        "left_semi",
    )


def _collect_covered_dates(ranges_df: DataFrame) -> set[datetime.date]:
    """Collect the distinct dates in the inclusive (start, end) ranges. The calendar bounds the result size."""
    dates_df = (
        ranges_df.toDF("first", "last")
        .distinct()
        .select(explode(sequence("first", "last")).alias("day"))
    )
    valid_df = dates_df.filter(
        col("day").between(
            date_literal(datetime.date.min), date_literal(datetime.date.max)
        )
    )
    return {row.day for row in valid_df.distinct().collect()}
