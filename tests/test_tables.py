"""Tests for table storage: merge semantics, failure recovery and file layout."""

import re
import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from reviewmill.operators.keyed import DedupSpec
from reviewmill.scale.scratch import ScratchDir, materialize, scratch_scope
from reviewmill.storage import merging
from reviewmill.storage.layouts import DatePartitionLayout, HashBucketLayout
from reviewmill.storage.merging import CounterTable, UpsertTable, SummingTable
from reviewmill.storage.tables import NO_LOAD_ID, Table
from tests.compare import assert_same_rows
from tests.rows import day, make_df, get_query_plan

KEY_VALUE_SCHEMA = "key string, value bigint"
COUNTER_SCHEMA = "review_date date, product_id string, review_count bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


@pytest.fixture
def summed(spark, tmp_path):
    return SummingTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, HashBucketLayout("key"), ["key"]
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return UpsertTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        HashBucketLayout("key"),
        DedupSpec(("key",), ("value",)),
    )


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*.parquet"), key=lambda file: file.name)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "absent"), KEY_VALUE_SCHEMA, HashBucketLayout("key")
    )
    assert table.find("a").collect() == []
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert (table.last_load(), table.purge()) == (NO_LOAD_ID, [])


def test_load_overwrites_table_without_affecting_existing_reader(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, HashBucketLayout("key"))
    table.load(pairs(("a", 1)))
    snapshot_df = table.read()
    table.load(pairs(("b", 2)))
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 1)], [("b", 2)])
    assert table.purge() == []
    assert spark.read.parquet(str(tmp_path)).select("key", "value").collect() == [
        ("b", 2)
    ]


def test_purge_reports_but_does_not_delete_files_from_another_run(
    spark, tmp_path, pairs
):
    Table(
        spark,
        str(tmp_path / "ours"),
        KEY_VALUE_SCHEMA,
        HashBucketLayout("key", grain=5),
    ).load(pairs(("a", 1)))
    shutil.copytree(tmp_path / "ours", tmp_path / "theirs")
    table = Table(
        spark, str(tmp_path / "theirs"), KEY_VALUE_SCHEMA, HashBucketLayout("key")
    )
    other_run_files = list_data_files(tmp_path / "theirs")
    assert table.layout.grain == 5 and table.find("a").collect() == [("a", 1)]
    table.load(pairs(("b", 2)))
    assert (
        table.purge() == [str(other_run_files[0].parents[1])]
        and other_run_files[0].exists()
    )


def test_duplicate_loads_are_skipped_and_out_of_order_load_is_rejected(summed, pairs):
    for load_id in (0, 0, 2, 0, 2):
        summed.load(pairs(("a", 10**load_id)), load_id)
    with pytest.raises(ValueError, match="too late"):
        summed.load(pairs(("a", 10)), 1)
    assert (summed.read().collect(), summed.last_load()) == ([("a", 101)], 2)
    with pytest.raises(ValueError, match="numbered from 0"):
        summed.load(pairs(), -1)


def test_loads_without_id_and_compaction_preserve_last_load_id(summed, pairs):
    summed.load(pairs(("a", 1)), 7)
    summed.load(pairs(("a", 2), ("b", 5)))
    summed.compact()
    summed.load(pairs(("a", 1)), 7)
    assert_same_rows(summed.read(), [("a", 3), ("b", 5)])
    assert summed.purge() == [] and len(summed.folder.names()) == 1


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, summed, pairs):
    summed.load(pairs(("a", 1)), 0)
    failing_df = spark.range(4).select(
        lit("a"), when(col("id") == 3, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(Exception, match="lost"):
        summed.load(failing_df.toDF("key", "value"), 1)
    assert (summed.read().collect(), summed.last_load()) == ([("a", 1)], 0)
    summed.load(pairs(("a", 4)), 1)
    assert summed.read().collect() == [("a", 5)]


def test_only_partition_exceeding_append_limit_is_compacted(summed, pairs, monkeypatch):
    monkeypatch.setattr(merging, "MAX_APPENDS", 3)
    summed.load(pairs(("quiet", 1)), 0)
    cold_partition_files = set(summed.read().inputFiles())
    for load_id in range(1, 7):
        summed.load(pairs(("busy", 1)), load_id)
    assert cold_partition_files <= set(summed.read().inputFiles())
    assert (
        len({file.rpartition("/")[0] for file in summed.find("busy").inputFiles()}) <= 3
    )
    assert summed.find("busy").collect() == [("busy", 6)]


def test_upsert_keeps_max_row_per_key_and_drops_null_keys(keyed, pairs):
    keyed.load(pairs(("a", 5), ("a", 3), ("b", None), (None, 1)))
    keyed.load(pairs(("a", None), ("b", 1), ("c", None)))
    assert_same_rows(keyed.read(), [("a", 5), ("b", 1), ("c", None)])


def test_upsert_merges_out_of_order_load(keyed, pairs):
    keyed.load(pairs(("a", 2)), 2)
    keyed.load(pairs(("a", 1), ("new", 1)), 1)
    assert_same_rows(keyed.read(), [("a", 2), ("new", 1)])
    assert keyed.last_load() == 2


def test_small_upsert_rewrites_one_partition_and_avoids_merge_on_read(keyed, pairs):
    keyed.load(pairs(*((f"k{i}", 0) for i in range(100))))
    original_files = set(keyed.read().inputFiles())
    bucket_files = set(keyed.find("k7").inputFiles())
    keyed.load(pairs(("k7", 1)))
    assert (
        original_files - set(keyed.read().inputFiles()) == bucket_files < original_files
    )
    assert not re.search("Exchange|Aggregate|Sort", get_query_plan(keyed.read()))
    assert_same_rows(keyed.read(), [(f"k{i}", int(i == 7)) for i in range(100)])


def test_upsert_shuffles_once_unless_a_key_is_hot(keyed, pairs, as_if_large):
    def get_shuffle_types(*rows: tuple) -> list[str]:
        return re.findall(
            r"Arguments: (\w+)partitioning",
            get_query_plan(keyed.ranged_winners(pairs(*rows), pairs())),
        )

    assert get_shuffle_types(("a", 1), ("a", 2), ("b", 1)) == ["range"]
    assert get_shuffle_types(*[("a", 1)] * 9, ("b", 1)) == ["hash", "range"]


def test_upsert_counts_only_candidate_hot_keys(keyed, pairs, as_if_large, monkeypatch):
    measure_spy = Mock(wraps=merging.HotKeys.measure)
    monkeypatch.setattr(merging.HotKeys, "measure", measure_spy)
    unique_key_rows = [(f"k{i}", 0) for i in range(100)]
    keyed.load(pairs(*unique_key_rows, *(("hot", value) for value in range(9))))
    assert_same_rows(measure_spy.call_args.args[0].select("key"), [("hot",)] * 9)
    assert_same_rows(keyed.read(), [*unique_key_rows, ("hot", 8)])


def test_counter_table_overwrites_and_clears_whole_days(spark, tmp_path):
    table = CounterTable(
        spark, str(tmp_path), COUNTER_SCHEMA, DatePartitionLayout("review_date")
    )
    table.load(
        make_df(
            spark,
            COUNTER_SCHEMA,
            [(day(1), "A", 1), (day(2), "A", 2), (day(2), "B", 2), (day(3), "A", 3)],
        )
    )
    table.load(make_df(spark, COUNTER_SCHEMA, [(day(2), "B", 9), (day(3), None, 0)]))
    expected = [(day(1), "A", 1), (day(2), "B", 9)]
    assert_same_rows(table.read(), expected)
    assert table.find(day(3)).collect() == []
    table.compact()
    assert_same_rows(table.read(), expected)


def test_bucket_files_cover_disjoint_ranges_in_serving_order(
    spark, tmp_path, pairs, many_tasks
):
    table = Table(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        HashBucketLayout("key", ("-value",), grain=2),
    )
    table.load(pairs(*((f"k{value % 7}", value) for value in range(300))))
    for bucket_dir in tmp_path.glob("*/bucket=*"):
        files = list_data_files(bucket_dir)
        sort_keys = [
            (row["key"], -row["value"])
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 2 and sort_keys == sorted(sort_keys)
    assert table.find("k0").count() == 43


def test_hot_key_is_sorted_across_multiple_files_in_one_bucket(
    spark, tmp_path, pairs, many_tasks
):
    table = Table(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, HashBucketLayout("key", ("-value",))
    )
    table.load(
        pairs(*(("busy" if value % 2 else f"k{value}", value) for value in range(600)))
    )

    rows_by_file = {
        file: pq.ParquetFile(file).read().to_pylist()
        for file in list_data_files(tmp_path)
    }
    hot_key_entries = [
        (file, row["value"])
        for file, rows in rows_by_file.items()
        for row in rows
        if row["key"] == "busy"
    ]
    assert [value for _, value in hot_key_entries] == list(range(599, 0, -2))
    assert len({file for file, _ in hot_key_entries}) >= 3
    [bucket_dir] = {file.parent for file, _ in hot_key_entries}

    # Corrupt all other buckets so the lookup succeeds only if it prunes them.
    corrupted = [
        file.write_text("damaged") for file in rows_by_file if file.parent != bucket_dir
    ]
    assert corrupted and table.find("busy").count() == 300


@pytest.mark.parametrize(
    ("period", "directories", "needed"),
    [
        ("year", 2, ["2024"]),
        ("month", 4, ["2024-01", "2024-02"]),
        ("day", 6, ["2024-01-31", "2024-02-01"]),
    ],
)
def test_date_range_query_prunes_partitions(
    spark, tmp_path, period, directories, needed
):
    table = CounterTable(
        spark,
        str(tmp_path),
        COUNTER_SCHEMA,
        DatePartitionLayout("review_date", grain=period),
    )
    table.load(
        make_df(
            spark,
            COUNTER_SCHEMA,
            [(day(day_number), "A", 1) for day_number in (0, 30, 31, 32, 33, 61)],
        )
    )
    assert len({file.parent for file in list_data_files(tmp_path)}) == directories

    # Corrupt every partition outside the date range to verify that none of them is read.
    for file in list_data_files(tmp_path):
        if file.parent.name.removeprefix("period=") not in needed:
            file.write_text("damaged")
    assert_same_rows(
        table.between(day(31), day(32)), [(day(31), "A", 1), (day(32), "A", 1)]
    )


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, pairs):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with ScratchDir(spark) as outer:
        outer_df = outer.keep(pairs(("a", 1)))
        with ScratchDir(spark) as inner:
            assert inner.path.startswith(checkpoint_dir)
            inner_df = inner.advance(inner.advance(outer_df))
            assert inner_df.collect() == [("a", 1)] and len(inner.names()) == 1
        assert inner.names() == [] and outer_df.collect() == [("a", 1)]


def test_scratch_scope_deletes_only_data_materialized_within_it(pairs):
    outer_df = materialize(pairs(("a", 1)))
    with scratch_scope():
        files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert (
        files
        and not any(file.exists() for file in files)
        and outer_df.collect() == [("a", 1)]
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ScratchDir(mock_spark)
