"""Helpers for selecting ``doc_id`` and ``text`` and for filtering full rows by operator results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from reviewmill.scale.joins import split_by_keys
from reviewmill.scale.scratch import materialize


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a non-null string."""
    return docs_df.select(_doc_id().alias("doc_id"), text_or_empty().alias("text"))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return the result of ``select_texts`` with a ``row_key`` column added."""
    return select_texts(docs_df).withColumn("row_key", row_key())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Return a document's 16-byte join key, shared only by rows with the same ID and text."""
    return unhex(md5(concat_ws(":", _doc_id(), xxhash64(text_or_empty()))))


def exclude_by_row_key(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in the materialized ``excluded_df``, preserving all columns."""
    candidates_df, unmatched_df = split_by_keys(
        _pack_rows(docs_df), excluded_df.select("row_key")
    )
    return unmatched_df.unionByName(
        candidates_df.join(excluded_df, "row_key", "left_anti")
    ).select("row.*")


def drop_marked_duplicates(docs_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Drop documents that are marked for removal as duplicates.

    ``duplicates_df`` has ``row_key`` and ``kept`` for every member of a duplicate group. Among rows with the same key,
    only the first is kept, ordered by the other columns. Most documents without a duplicate avoid the shuffle.
    """
    keep_flags_df = materialize(
        duplicates_df.groupBy("row_key").agg(F.max("kept").alias("kept"))
    )
    candidates_df, unmatched_df = split_by_keys(
        _pack_rows(docs_df), keep_flags_df.select("row_key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(to_json(col("row").dropFields("text")))
    )
    deduplicated_df = (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )
    retained_df = deduplicated_df.join(
        keep_flags_df.filter(~col("kept")), "row_key", "left_anti"
    )
    return unmatched_df.unionByName(retained_df).select("row.*")


def _doc_id() -> Column:
    return col("doc_id").cast("bigint")


def _pack_rows(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(row_key().alias("row_key"), struct("*").alias("row"))
