"""Service traffic metrics in five-minute windows, computed from a request log stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, window
from pyspark.sql.streaming import DataStreamWriter

from reviewmill.operators.requests import LOOKUP_KEY, parse_requests, reply_rows
from reviewmill.scale.joins import prefilter
from reviewmill.scale.scratch import ScratchDir
from reviewmill.storage.layouts import DatePartitionLayout
from reviewmill.storage.merging import SummingTable
from reviewmill.streaming.base import StreamJob
from reviewmill.streaming.copies import deduplicate_stream

WINDOW_DURATION = "5 minutes"


class RequestTrafficJob(StreamJob):
    """Counts requests (total, invalid, empty and uncached) and rows served per window and route.

    Requests are deduplicated by ID. ``response_sizes_df`` is a materialized result of ``compute_response_sizes``.
    """

    def __init__(self, spark: SparkSession, path: str, response_sizes_df: DataFrame):
        super().__init__(spark, path)
        self.sizes = response_sizes_df
        self.table = SummingTable(
            spark,
            f"{path}/traffic",
            "window_start timestamp_ntz, route string, requests bigint, invalid_requests bigint, "
            "empty_requests bigint, uncached_requests bigint, rows_served bigint",
            DatePartitionLayout("window_start", ("route",)),
            ["window_start", "route"],
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        requests_df = deduplicate_stream(
            parse_requests(stream_df).filter("served"), col("request_id")
        )
        return requests_df.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate identical requests so a frequent lookup enters the join only once per window.
        windowed_df = batch_df.withColumn(
            "window_start", window("requested_at", WINDOW_DURATION).start
        )
        counts_df = windowed_df.groupBy(
            "window_start", *LOOKUP_KEY, "row_limit", "uncached"
        ).count()
        with ScratchDir(self.spark) as scratch:
            # Materialize replayed batches too: request IDs reach the state store only if the rows are read.
            lookups_df = scratch.keep(counts_df)
            joined_df = lookups_df.join(
                prefilter(self.sizes, lookups_df.select(LOOKUP_KEY)), LOOKUP_KEY, "left"
            )
            traffic_df = joined_df.groupBy("window_start", "route").agg(
                F.sum("count").alias("requests"),
                _weighted_sum(isnull("asked")).alias("invalid_requests"),
                _weighted_sum(reply_rows() == 0).alias("empty_requests"),
                _weighted_sum(col("uncached")).alias("uncached_requests"),
                _weighted_sum(reply_rows()).alias("rows_served"),
            )
            self.table.load(traffic_df, batch_id)
        self.table.purge()


def _weighted_sum(value_per_request: Column) -> Column:
    return F.sum(coalesce(value_per_request.cast("bigint"), lit(0)) * col("count"))
