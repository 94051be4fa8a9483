"""Persist daily sketches for estimating distinct counts over any date range without scanning reviews."""

from pyspark.sql import DataFrame

from reviewmill.operators.estimates import build_daily_sketches
from reviewmill.storage.layouts import DatePartitionLayout
from reviewmill.storage.merging import GroupOverwriteTable

SKETCH_SCHEMA = (
    "review_date date, review_count bigint, reviewers binary, products binary"
)


def store_daily_sketches(strict_df: DataFrame, path: str) -> GroupOverwriteTable:
    """Write sketches for each date in ``strict_df`` to the table at ``path``, leaving other dates unchanged."""
    table = GroupOverwriteTable(
        strict_df.sparkSession,
        path,
        SKETCH_SCHEMA,
        DatePartitionLayout("review_date", grain="year"),
    )
    table.load(build_daily_sketches(strict_df))
    return table
