"""Streaming jobs that maintain running totals.

Each micro-batch is aggregated independently and added to a ``SummingTable`` under its batch ID. The table is
the only state, so cost scales with batch size and no executor holds all dates and products in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide
from pyspark.sql.streaming import DataStreamWriter

from reviewmill.operators.cleaning import clean_lenient, clean_strict
from reviewmill.operators.counters import COUNTER_KEY, compute_all_counters
from reviewmill.storage.layouts import DatePartitionLayout, HashBucketLayout
from reviewmill.storage.merging import SummingTable
from reviewmill.streaming.base import StreamJob


class DailyCountersJob(StreamJob):
    """Maintains the four daily counters, identified by the ``counter`` column, from a stream of raw reviews."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = SummingTable(
            spark,
            f"{path}/counters",
            "counter string, review_date date, product_id string, customer_id int, review_count bigint",
            DatePartitionLayout(
                "review_date", ("counter", "product_id", "customer_id")
            ),
            COUNTER_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            clean_strict(stream_df)
            .drop("review_id", "review_body")
            .writeStream.foreachBatch(self._add)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.load(compute_all_counters(batch_df), batch_id)
        self.table.purge()


class ProductStatsJob(StreamJob):
    """Maintains each product's verified review count and average rating from a stream of raw reviews.

    Stores the sum and count of ratings rather than their average, so all ratings are weighted equally.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = SummingTable(
            spark,
            f"{path}/product_sums",
            "product_id string, total_reviews bigint, ratings bigint, rating_sum double",
            HashBucketLayout("product_id"),
            ["product_id"],
        )

    def read(self) -> DataFrame:
        avg_rating = try_divide("rating_sum", "ratings").alias("avg_rating")
        return self.table.read().select("product_id", "total_reviews", avg_rating)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            clean_lenient(stream_df)
            .select("product_id", "star_rating")
            .writeStream.foreachBatch(self._add)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy("product_id").agg(
            count("*").alias("total_reviews"),
            count("star_rating").alias("ratings"),
            F.sum("star_rating").alias("rating_sum"),
        )
        self.table.load(totals_df, batch_id)
        self.table.purge()
