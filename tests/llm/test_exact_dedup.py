"""Test exact deduplication against an in-memory reference that groups by normalized text."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, length, lit, shiftleft, xxhash64

from reviewmill.llm.exact_dedup import (
    HashIndex,
    build_index,
    drop_exact_duplicates,
    split_buckets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.rows import get_query_plan

TEXT_VARIANTS = [
    "a b",
    "a \t\r\n b",
    "a\x0bb",
    "a\nb",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a\u00a0b",
]
ROWS = [
    *enumerate(TEXT_VARIANTS),
    *((100 + i, generate_text(i % 60, 30)) for i in range(100)),
    *((500 - i, "a third of all rows") for i in range(70)),
    *make_edge_case_rows(),
]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            position == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids)
    ]


def four_keys(text):
    return shiftleft(xxhash64(text), 62)


@pytest.mark.parametrize("bucket_bytes", [6000, 2**26])
@pytest.mark.parametrize("key_of", [xxhash64, four_keys])
def test_groups_do_not_depend_on_bucket_size_or_collisions(spark, bucket_bytes, key_of):
    index = build_index(documents(spark, ROWS), bucket_bytes, key_of)
    assert_same_rows(index.groups().drop("row_key"), reference_exact_dedup(ROWS))


def test_duplicate_texts_are_distributed_across_files(spark):
    index = build_index(
        documents(spark, [(doc_id, "copy") for doc_id in range(200)]), bucket_bytes=9000
    )
    rows_per_file = [
        count for _, count in index.entries.groupBy(input_file_name()).count().collect()
    ]
    assert len(rows_per_file) >= 5 and max(rows_per_file) < 70


def test_hot_keys_with_long_common_prefix_get_separate_buckets(spark):
    def hash_with_common_prefix(text):
        return shiftleft(length(text).cast("bigint"), 54)

    index = build_index(
        documents(spark, enumerate(["xx", "xxx"] * 100)), 9000, hash_with_common_prefix
    )
    assert (
        index.entries.filter("page IS NULL").isEmpty()
        and index.entries.select("bucket").distinct().count() == 2
    )


def test_persisted_index_lookup_pushes_down_bucket_filter(spark, tmp_path):
    build_index(documents(spark, ROWS), bucket_bytes=6000, path=str(tmp_path))
    index = HashIndex.open(spark, str(tmp_path))
    assert_same_rows(index.copies_of("a\tb"), [(0,), (1,), (2,), (3,)])
    assert index.copies_of(
        "unknown"
    ).collect() == [] and "EqualTo(bucket" in get_query_plan(index.copies_of(None))


def test_splits_only_overflowing_buckets_and_doubles_directory():
    loads = np.array([6, 6, 1, 1, 1, 1, 1, 1])
    depth, first_slots = split_buckets(loads, np.ones(8, int), capacity=6)
    assert (depth, first_slots.tolist()) == (3, [0, 1, 2, 4])


def test_single_hot_key_does_not_trigger_split():
    loads = np.array([100, 1, 1, 1, 1, 1, 1, 1])
    assert split_buckets(loads, loads, capacity=6)[0] == 1


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(row[0], "extra") for row in reference_exact_dedup(ROWS) if row[3]],
    )


def test_handles_empty_corpus(spark):
    assert build_index(documents(spark, [])).groups().collect() == []


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_are_distributed_across_pages_and_deduplicated(spark, doc_id):
    columns = lit(doc_id).cast("bigint").alias("doc_id"), lit(
        "the same words " * 20
    ).alias("text")
    index = build_index(
        spark.range(0, 600, numPartitions=24).select(*columns), bucket_bytes=20_000
    )
    assert index.entries.groupBy("page").count().agg(F.max("count")).first()[0] < 200
    counts_df = index.groups().groupBy("keep_id", "group_size", "kept").count()
    assert_same_rows(counts_df, [(doc_id, 600, True, 1), (doc_id, 600, False, 599)])
