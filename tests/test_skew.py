"""Tests that joins and row numbering stay correct and distributed when one hot key holds a third of the rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from reviewmill.plans.catalog import discover_queries
from reviewmill.scale import joins, numbering
from reviewmill.scale.joins import HotKeys
from tests.compare import assert_same_rows
from tests.rows import make_df, get_query_plan

SKEWED_ROWS = [
    ("hot" if value % 3 == 0 else None if value % 20 == 1 else f"k{value // 4}", value)
    for value in range(600)
]
RIGHT_ROWS = [
    ("hot", "first"),
    ("hot", "second"),
    ("k1", "only"),
    (None, "never matched"),
    ("absent", "unused"),
]


@pytest.fixture
def rows(spark, as_if_large, many_tasks):
    return make_df(spark, "key string, value int", SKEWED_ROWS)


@pytest.fixture
def partners(spark):
    return make_df(spark, "key string, note string", RIGHT_ROWS)


def reference_row_numbers_desc() -> list[tuple]:
    return [
        (
            key,
            value,
            sum(
                other_key == key and other_value >= value
                for other_key, other_value in SKEWED_ROWS
            ),
        )
        for key, value in SKEWED_ROWS
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, partners, how):
    assert_same_rows(
        joins.salted_join(rows, partners, ["key"], ["value"], how),
        rows.join(partners, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(rows, partners):
    joined_df = joins.salted_join(rows, partners, ["key"], ["value"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_preserves_rows_when_hot_key_limit_is_exceeded(
    rows, partners, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert_same_rows(
        joins.salted_join(rows, partners, ["key"], ["value"]),
        rows.join(partners, "key"),
    )


def test_hot_keys_are_read_from_shared_storage(rows):
    hot_rows_df = HotKeys.measure(rows, ["key"], rows_per_salt=100).hot_rows(rows)
    assert hot_rows_df.inputFiles() and "InMemoryRelation" not in get_query_plan(
        hot_rows_df
    )
    assert_same_rows(hot_rows_df, [row for row in SKEWED_ROWS if row[0] == "hot"])


def test_join_skips_salting_without_hot_keys(partners):
    hot_keys = HotKeys.measure(partners, ["key"])
    assert not hot_keys and "salt" not in get_query_plan(
        hot_keys.join(partners, partners.select("key"), ["note"])
    )


def test_prefilter_with_spare_capacity_keeps_only_matches(rows, partners, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1000)
    filtered_df = joins.prefilter(rows, partners.select("key").dropna())
    assert_same_rows(
        filtered_df, [row for row in SKEWED_ROWS if row[0] in ("hot", "k1")]
    )


def test_undersized_prefilter_keeps_all_rows_of_false_positive_keys(rows):
    target_keys = {key for key, value in SKEWED_ROWS if value < 200}
    filtered_rows = joins.prefilter(
        rows, rows.filter("value < 200").select("key")
    ).collect()
    retained_keys = {row.key for row in filtered_rows}
    assert target_keys < retained_keys < {key for key, _ in SKEWED_ROWS}
    assert_same_rows(
        filtered_rows, [row for row in SKEWED_ROWS if row[0] in retained_keys]
    )


def test_row_numbers_are_correct_for_large_and_small_groups(rows):
    assert_same_rows(
        numbering.number_rows(rows, ["key"], ["-value"]), reference_row_numbers_desc()
    )


def test_global_row_numbers_are_consecutive_across_partitions(rows):
    assert_same_rows(
        numbering.number_rows_globally(rows, ["value"], "place"),
        [(*row, row[1] + 1) for row in SKEWED_ROWS],
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_top_per_group_with_small_and_large_limits(rows, limit):
    expected = [row for row in reference_row_numbers_desc() if row[2] <= limit]
    assert_same_rows(
        numbering.top_per_group(rows, ["key"], ["-value"], limit), expected
    )
