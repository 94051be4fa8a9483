"""Schemas and readers for the Parquet datasets in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from reviewmill.columns import EXPORT_SCHEMA

SCHEMAS = {
    # The review export.
    "raw_reviews": EXPORT_SCHEMA,
    # Incremental loads containing only new, edited and resent reviews.
    "review_updates": f"{EXPORT_SCHEMA}, load_seq int, received_at timestamp_ntz",
    # Later exports that reload whole days.
    "review_reloads": f"{EXPORT_SCHEMA}, load_seq int",
    # Delivered CSV files, one per row.
    "review_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    # The query service's request log, with raw request parameters.
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, product_id string, "
        "star_rating string, customer_id string, review_date string, row_limit string, no_cache string"
    ),
    # Reporting periods for the rankings that analysts request.
    "report_periods": "period_id bigint, period_name string, date_from date, date_to date, row_limit int",
    # Shop events, a second source of reviews.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from a data folder."""
    return read_with_schema(spark, dataset_path(data_dir, name), name)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any Parquet path with the declared schema of the named dataset."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """List files recursively. The listing is reused across actions, and only reading ``content`` opens the files."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True)


def fingerprint(files: DataFrame) -> str:
    """Hash the paths, sizes and modification times in a ``list_files`` result."""
    return (
        files.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )
