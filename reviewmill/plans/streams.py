"""Backfills that replay a full dataset through each streaming job."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.plans import inputs
from reviewmill.scale.scratch import materialize
from reviewmill.sources.datasets import read_dataset
from reviewmill.streaming.replay import replay
from reviewmill.streaming.reviews import ReviewDedupJob, FileIngestJob, ReviewUpsertJob
from reviewmill.streaming.sprees import HaterSpreeJob
from reviewmill.streaming.totals import DailyCountersJob, ProductStatsJob
from reviewmill.streaming.traffic import RequestTrafficJob


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive, appending the rows that pass strict validation."""
    files = read_dataset(spark, data_dir, "review_files").select("file_id", "content")
    return replay(
        files,
        FileIngestJob(
            spark, inputs.new_output_path(spark), file_column="file_id bigint"
        ),
    )


def stream_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the four daily counters from the review stream."""
    return replay(
        _read_export_without_text(spark, data_dir),
        DailyCountersJob(spark, inputs.new_output_path(spark)),
    )


def stream_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's verified review count and average rating from the review stream."""
    return replay(
        _read_export_without_text(spark, data_dir),
        ProductStatsJob(spark, inputs.new_output_path(spark)),
    )


def stream_upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order changes into the ``reviews_by_product`` table."""
    table = inputs.build_warehouse(
        spark, data_dir, "reviews_by_product"
    ).reviews_by_product
    return replay(
        inputs.read_updates(spark, data_dir),
        ReviewUpsertJob(table, inputs.new_output_path(spark)),
    )


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, emitting each version of a review once."""
    return replay(
        inputs.read_updates(spark, data_dir),
        ReviewDedupJob(spark, inputs.new_output_path(spark)),
    )


def stream_hater_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of low ratings per customer in the review stream."""
    return replay(
        _read_export_without_text(spark, data_dir),
        HaterSpreeJob(spark, inputs.new_output_path(spark)),
    )


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming request counts and response sizes per route and five-minute window."""
    job = RequestTrafficJob(
        spark,
        inputs.new_output_path(spark),
        materialize(inputs.read_response_sizes(spark, data_dir)),
    )
    return replay(read_dataset(spark, data_dir, "api_requests"), job)


def _read_export_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.export(spark, data_dir).drop("review_body")
