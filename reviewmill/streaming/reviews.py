"""Streaming jobs that store reviews."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from reviewmill.columns import REVIEW_COLUMNS, STRICT_SCHEMA
from reviewmill.operators.cleaning import clean_strict
from reviewmill.scale.folders import Folder
from reviewmill.scale.scratch import ScratchDir
from reviewmill.sources.csv_files import read_file_batch
from reviewmill.sources.csv_records import extract_reviews, split_files
from reviewmill.storage.merging import UpsertTable
from reviewmill.streaming.base import StreamJob
from reviewmill.streaming.copies import deduplicate_stream


class ReviewAppendJob(StreamJob):
    """Base job that appends strictly cleaned rows via Spark's file sink, which commits each batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str = STRICT_SCHEMA):
        super().__init__(spark, path)
        self.schema = schema
        self.output = Folder(spark, f"{path}/reviews")
        self.output.create()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.output.path)

    def _append(self, cleaned_df: DataFrame) -> DataStreamWriter:
        return cleaned_df.writeStream.format("parquet").option("path", self.output.path)


class FileIngestJob(ReviewAppendJob):
    """Ingests each incoming CSV file once and appends the rows that pass strict cleaning.

    The stream has one row per file: its ``content`` and the ``file_column`` that identifies it.
    Empty or incomplete files produce no rows and do not fail the stream.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_column: str = "file_name string"
    ):
        super().__init__(spark, path, f"{file_column}, {STRICT_SCHEMA}")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._append(clean_strict(extract_reviews(split_files(stream_df))))


class FolderIngestJob(StreamJob):
    """Like ``FileIngestJob``, but for ``stream_file_names``, whose files may be compressed or of any size.

    Each micro-batch loads its files with a batch read and writes to its own directory, which becomes visible
    only when complete. Replays of a committed batch are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.folder = Folder(spark, path)
        self.folder.child("reviews").create()

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"file_name string, {STRICT_SCHEMA}")
        return reader.parquet(
            self.folder.child("reviews").path, recursiveFileLookup=True
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._append)

    def _append(self, files_df: DataFrame, batch_id: int) -> None:
        staging_dir = f"attempts/{uuid.uuid4().hex}"
        committed_dir = f"reviews/batch={batch_id}"
        if not self.folder.has(committed_dir):
            clean_strict(read_file_batch(files_df)).write.parquet(
                self.folder.child(staging_dir).path
            )
            self.folder.move(staging_dir, committed_dir)


class ReviewDedupJob(ReviewAppendJob):
    """Appends each version of a review once, dropping duplicates no matter how late they arrive.

    The state store holds a 32-byte digest per version instead of the full text.
    """

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_strict(stream_df.select(*REVIEW_COLUMNS))
        digest = unhex(sha2(to_json(struct(*REVIEW_COLUMNS)), 256))
        return self._append(deduplicate_stream(cleaned_df, digest))


class ReviewUpsertJob(StreamJob):
    """Cleans raw reviews that carry a ``load_seq`` and upserts them into a keyed table.

    Conflicts are resolved solely by the table's precedence order, so a late row from an older load never
    overwrites a newer one and batch replays are idempotent.
    """

    def __init__(self, table: UpsertTable, path: str):
        super().__init__(table.spark, path)
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return clean_strict(stream_df).writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            self.table.load(scratch.keep(batch_df))
        self.table.purge()
