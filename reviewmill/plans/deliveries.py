"""Queries that convert delivered files and shop events into a review export."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators.quality import audit_files
from reviewmill.sources import csv_records, events
from reviewmill.sources.datasets import read_dataset


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered CSV files, mapping fields to columns using each file's header."""
    files = read_dataset(spark, data_dir, "review_files").select("file_id", "content")
    return csv_records.extract_reviews(csv_records.split_files(files))


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for missing columns, field count mismatches and duplicate delivery."""
    return audit_files(read_dataset(spark, data_dir, "review_files"))


def reviews_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shop events to the review export schema."""
    return events.convert_events_to_reviews(read_dataset(spark, data_dir, "events"))
