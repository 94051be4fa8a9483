"""Exact deduplication using an extendible hash index on shared storage.

1. A first pass computes the data size for each prefix of the texts' 64-bit hash keys.
2. The directory starts with two buckets. Buckets over capacity are split on their next key bit, and the
   directory doubles whenever a bucket being split is already at the global depth.
3. Each bucket is a key range processed by one task. The task resolves hash collisions by chaining,
   compares texts byte for byte to find each row's chain entry, and writes the bucket file.

Splitting cannot separate duplicates of the same text, so a bucket's hot key is spread over overflow pages,
each with its own task. One representative text per page and chain entry is then compared across pages.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewmill.llm.documents import drop_marked_duplicates, select_keyed_texts
from reviewmill.llm.words import iter_chunks
from reviewmill.scale.scratch import ScratchDir

BUCKET_BYTES = 64 * 2**20
MIN_BUCKET_BYTES = 2**16
# Per-row overhead added to the text size, so that empty texts also count towards bucket capacity.
ROW_BYTES = 256
# Caps the size of the broadcast directory. Oversized buckets are not split past this depth; tasks stream their rows.
MAX_DEPTH = 20

_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "page": pa.int32(),
        "key": pa.int64(),
        "link": pa.int32(),
        "doc_id": pa.int64(),
        "row_key": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "text_sha256": pa.string(),
        "overflow_text": pa.binary(),
    }
)


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index: the directory (one row per slot) and bucket entries (one row per document)."""

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the index that ``build_index`` wrote to ``path``."""
        entries = spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(
            f"{path}/buckets"
        )
        return cls(spark.read.parquet(f"{path}/directory"), entries)

    def copies_of(
        self, text: str | None, hash_fn: Callable[[Column], Column] = xxhash64
    ) -> DataFrame:
        """Return the doc_id of every indexed document matching ``text``, reading only the bucket it hashes to."""
        probe = _with_dedup_key(
            self.directory.withColumn("text", lit(text or "")), hash_fn
        )
        matching_slot = probe.where(col("slot") == _directory_slot(col("depth")))
        bucket, key, digest = matching_slot.select(
            "bucket", "key", sha2("text", 256)
        ).first()
        candidates = self.entries.where((col("bucket") == bucket) & (col("key") == key))
        return candidates.where(col("text_sha256") == digest).select("doc_id")

    def groups(self) -> DataFrame:
        """Return each document's duplicate group: doc_id, keep_id, group_size, kept, text_sha256 and row_key."""
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"]
        overflow = self.entries.where(col("page").isNotNull())
        precedence = struct(col("doc_id").isNull(), "doc_id", "row_key", "page")
        cross_page_groups = (
            overflow.where("kept")
            .groupBy("key", "overflow_text")
            .agg(
                F.min("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
                min_by("page", precedence).alias("kept_page"),
                collect_list(struct("page", "link")).alias("links"),
            )
            .select("key", "keep_id", "group_size", "kept_page", inline("links"))
        )
        merged = overflow.drop("keep_id", "group_size").join(
            cross_page_groups, ["key", "page", "link"]
        )
        merged = merged.withColumn(
            "kept", col("kept") & (col("page") == col("kept_page"))
        )
        return (
            self.entries.where(col("page").isNull())
            .select(columns)
            .unionByName(merged.select(columns))
        )


def build_index(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    hash_fn: Callable[[Column], Column] = xxhash64,
    path: str | None = None,
) -> HashIndex:
    """Index documents by text, collapsing each run of spaces, tabs and line breaks to a single space.

    Exactly one row per duplicate group is kept: the one with the smallest doc_id, nulls last.
    Identical rows are treated as ordinary duplicates. Null and empty texts are equal, texts of any length are
    compared in full, and empty input produces an empty index. The groups do not depend on ``hash_fn``.

    The index is written to the new directory ``path``, or by default to a scratch directory that lasts
    until the application ends.
    """
    spark = docs.sparkSession
    keyed_df = _with_dedup_key(select_keyed_texts(docs), hash_fn)
    path = path or ScratchDir(spark).path

    slots = _plan_directory(keyed_df, bucket_bytes)
    directory = spark.createDataFrame(slots)
    directory.coalesce(1).write.parquet(f"{path}/directory")
    num_partitions = slots["first_owner"][-1].as_py() + slots["pages"][-1].as_py() + 1

    is_hot_key = (col("pages") > 0) & (col("key") == col("heaviest_key"))
    # The input partition ID spreads duplicates with equal or null IDs. Unlike row position, it is stable across retries.
    salt = xxhash64("doc_id", spark_partition_id())
    partitioned_df = (
        keyed_df.join(
            broadcast(directory),
            _directory_slot(slots["depth"][0].as_py()) == col("slot"),
        )
        .withColumn("page", when(is_hot_key, pmod(salt, "pages").cast("int") + 1))
        .repartitionById(
            num_partitions, (col("first_owner") + coalesce("page", lit(0))).cast("int")
        )
        .sortWithinPartitions("key", asc_nulls_last("doc_id"), "row_key")
        .select("bucket", "page", "key", "doc_id", "row_key", "text")
    )
    partitioned_df.mapInArrow(
        _index_partition, from_arrow_schema(_ENTRY_SCHEMA)
    ).write.parquet(f"{path}/buckets")
    return HashIndex.open(spark, path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``build_index``, preserving all input columns."""
    return drop_marked_duplicates(
        docs, build_index(docs).groups().where(col("group_size") > 1)
    )


def split_buckets(
    prefix_bytes: np.ndarray, hot_key_bytes: np.ndarray, capacity: float
) -> tuple[int, np.ndarray]:
    """Split oversized buckets and return the directory's global depth and the first slot of each bucket.

    ``prefix_bytes`` and ``hot_key_bytes`` hold the total size and the size of the largest key for each
    fixed-length key prefix. A bucket is oversized if it exceeds ``capacity`` even without its largest key.
    """
    depth, local_depths = 1, np.array([1, 1])
    while True:
        is_first_slot = np.arange(2**depth) % 2 ** (depth - local_depths) == 0
        starts = np.flatnonzero(is_first_slot) * (len(prefix_bytes) >> depth)
        splittable_bytes = np.add.reduceat(prefix_bytes, starts) - np.maximum.reduceat(
            hot_key_bytes, starts
        )
        needs_split = (splittable_bytes > capacity)[np.cumsum(is_first_slot) - 1] & (
            2**local_depths < len(prefix_bytes)
        )
        if not needs_split.any():
            return depth, np.flatnonzero(is_first_slot)
        local_depths = local_depths + needs_split
        if local_depths.max() > depth:
            depth = depth + 1
            local_depths = np.repeat(local_depths, 2)


def _with_dedup_key(df: DataFrame, hash_fn: Callable[[Column], Column]) -> DataFrame:
    """Normalise whitespace in ``text``, cast it to binary and add its hash as ``key``."""
    # The pattern skips single spaces, which avoids most replacements.
    normalised = regexp_replace(
        "text", r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )
    return df.withColumn("text", normalised.cast("binary")).withColumn(
        "key", hash_fn(col("text"))
    )


def _directory_slot(depth: Column | int) -> Column:
    return call_function("shiftrightunsigned", col("key"), 64 - lit(depth))


def _plan_directory(df: DataFrame, bucket_bytes: int) -> pa.Table:
    """Return one row per slot with the depth, bucket, hot key, overflow page count and first partition ID."""
    capacity, prefix_bytes, hot_key_bytes, hot_keys = _compute_prefix_stats(
        df, bucket_bytes
    )
    depth, first_slots = split_buckets(prefix_bytes, hot_key_bytes, capacity)
    slot_to_bucket = np.searchsorted(first_slots, np.arange(2**depth), side="right") - 1

    slot_width = len(prefix_bytes) >> depth
    hot_prefixes = np.lexsort((-hot_key_bytes, np.repeat(slot_to_bucket, slot_width)))[
        first_slots * slot_width
    ]
    pages_needed = np.ceil(hot_key_bytes[hot_prefixes] / capacity).astype(np.int64)
    pages = np.where(pages_needed > 1, pages_needed, 0)
    buckets = {
        "depth": np.full(len(first_slots), depth, np.int32),
        "bucket": np.arange(len(first_slots), dtype=np.int32),
        "heaviest_key": hot_keys[hot_prefixes],
        "pages": pages,
        "first_owner": np.cumsum(pages + 1) - (pages + 1),
    }
    return (
        pa.table(buckets)
        .take(slot_to_bucket)
        .append_column("slot", pa.array(np.arange(2**depth)))
    )


def _compute_prefix_stats(
    df: DataFrame, bucket_bytes: int
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket capacity and, per key prefix, the total bytes, the largest key's bytes and that key."""
    spark = df.sparkSession
    with ScratchDir(spark) as scratch:
        key_sizes = scratch.keep(
            df.groupBy("key").agg(F.sum(length("text") + ROW_BYTES).alias("load"))
        )
        total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 1
        bytes_per_partition = total_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        capacity = min(bucket_bytes, max(bytes_per_partition, MIN_BUCKET_BYTES))
        bits = max(math.ceil(math.log2(total_bytes / capacity)), 0)
        # Increase the prefix length until no two hot keys share a prefix.
        while True:
            bits = min(bits + 3, MAX_DEPTH)
            stats = (
                key_sizes.groupBy(_directory_slot(bits))
                .agg(F.sum("load"), F.max("load"), max_by("key", "load"))
                .toArrow()
            )
            prefix_bytes, hot_key_bytes, hot_keys = dense_stats = np.zeros(
                (3, 2**bits), np.int64
            )
            dense_stats[:, stats[0].to_numpy()] = [
                column.to_numpy() for column in stats.columns[1:]
            ]
            if bits == MAX_DEPTH or (prefix_bytes - hot_key_bytes).max() <= capacity:
                return capacity, prefix_bytes, hot_key_bytes, hot_keys


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
    entries = (
        entry
        for _, group in groupby(rows, itemgetter("key", "page"))
        for entry in _build_collision_chain(group)
    )
    for entry_batch in batched(entries, 10_000):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def _build_collision_chain(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield index entries for rows that share a hash key. The rows must be sorted by doc_id."""
    chain: list[tuple[bytes, list[dict]]] = []
    for row in rows:
        text = row.pop("text")
        members = next(
            (members for seen_text, members in chain if seen_text == text), None
        )
        if members is None:
            chain.append((text, members := []))
        members.append(row)

    for chain_index, (text, (first, *duplicates)) in enumerate(chain):
        digest = hashlib.sha256(text).hexdigest()
        group = {
            "link": chain_index,
            "keep_id": first["doc_id"],
            "group_size": 1 + len(duplicates),
            "text_sha256": digest,
        }
        yield first | group | {
            "kept": True,
            "overflow_text": text if first["page"] else None,
        }
        yield from (duplicate | group | {"kept": False} for duplicate in duplicates)
