"""Read and write review exports delivered as a CSV file or a folder of CSV files.

Spark's CSV source is unsuitable for these exports. It maps all files by position against a single header,
but their column order varies. With line breaks in review texts it reads each file in a single task, and
it either alters CRLF inside a field or misreads files with different line endings. Files are therefore
read as plain text and parsed with column expressions: small files whole, large files in blocks.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmill.columns import EXPORT_SCHEMA, REVIEW_COLUMNS
from reviewmill.sources.csv_blocks import split_lines
from reviewmill.sources.csv_records import extract_reviews, split_files
from reviewmill.sources.datasets import list_files

# Files up to this size are parsed in a single task, without a shuffle.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def read_export(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the reviews from a CSV file or folder, with their ``file_name``."""
    return extract_reviews(read_records(spark, path))


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the records from a CSV file, or recursively from a folder, with their ``file_name``."""
    return read_records_from_listing(list_files(spark, path), path)


def read_records_from_listing(files: DataFrame, path: str | list[str]) -> DataFrame:
    """Read the records, with their ``file_name``, from the CSV files that ``list_files`` found at ``path``.

    The path is listed again only if it contains a large or compressed file, which is read line by line.
    """
    is_large = (col("_metadata.file_size") > WHOLE_FILE_BYTES) | col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED)
    small_files = files.filter(~is_large).select(
        "_metadata.file_path", col("content").cast("string")
    )
    records = split_files(small_files.toDF("file_name", "content"))
    if files.filter(is_large).isEmpty():
        return records
    lines = files.sparkSession.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return records.unionByName(split_lines(lines.filter(is_large)))


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_name`` of each file that lands in a folder, without opening the files."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    files = reader.load(
        path,
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    return files.select(col("_metadata.file_path").alias("file_name"))


def read_file_batch(files: DataFrame) -> DataFrame:
    """Run ``read_export`` on one micro-batch from ``stream_file_names``, which limits how many names are collected."""
    # Spark reports files as URLs but interprets input paths as glob patterns.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.file_name))
        for row in files.collect()
    ]
    spark = files.sparkSession
    return (
        read_export(spark, paths)
        if paths
        else spark.createDataFrame([], f"file_name string, {EXPORT_SCHEMA}")
    )


def write_export(export_df: DataFrame, path: str) -> None:
    """Write an export to a new folder as CSV files whose text values round-trip through ``read_export``."""
    export_df.select(*REVIEW_COLUMNS).write.csv(
        path,
        header=True,
        quoteAll=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
