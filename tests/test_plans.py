"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from reviewmill.operators.cleaning import type_reviews
from reviewmill.operators.counters import compute_all_counters
from reviewmill.plans import cleaning, inputs, loads, rankings, tables
from reviewmill.sources.csv_records import split_files
from reviewmill.sources.datasets import read_dataset
from tests.compare import assert_same_rows
from tests.rows import get_query_plan

# The JVM does not JIT-compile methods above this bytecode size; they run interpreted, several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def sample(data_root) -> str:
    return f"{data_root}/sf0.001"


def count_plan_operators(df, operator_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_query_plan(df), re.MULTILINE)
    )


def test_cleaning_uses_no_python_udfs_or_shuffles(spark, sample):
    for query in (cleaning.reviews_strict, cleaning.reviews_lenient):
        assert not re.search("Python|Exchange", get_query_plan(query(spark, sample)))


def test_counter_prunes_columns_and_parses_each_date_once(spark, sample):
    plan = get_query_plan(tables.product_counts_by_date(spark, sample))
    assert (
        "ReadSchema: struct<review_id:string,product_id:string,star_rating:string,review_date:string>"
        in plan
    )
    assert "partial_count" in plan and plan.count("regexp_replace") == 1


def test_four_counters_share_one_scan_and_one_shuffle(spark, sample):
    counters_df = compute_all_counters(inputs.strict(spark, sample))
    assert (
        count_plan_operators(counters_df, "Scan"),
        count_plan_operators(counters_df, "Exchange"),
    ) == (1, 1)


def test_period_ranking_applies_partial_top_n_before_shuffle(spark, sample):
    plan = get_query_plan(rankings.top_products_period(spark, sample))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search(
        r"hashpartitioning\(period_id#\d+L, product_id|NestedLoop|Cartesian|SinglePartition",
        plan,
    )


def test_version_history_shuffles_initial_load_once(spark, sample):
    plan = get_query_plan(loads.review_version_history(spark, sample))
    assert "Exchange" not in plan.partition("Union")[0]


def test_csv_parsing_and_casting_codegen_stays_under_jit_limit(spark, sample):
    typed_df = type_reviews(split_files(read_dataset(spark, sample, "review_files")))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(typed_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_tie_breaking_is_deterministic_across_partition_counts(
    spark, sample, configure, many_tasks
):
    results = []
    for num_partitions in ("1", "4", "16"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(rankings.top_haters_period(spark, sample).collect())
    for result in results[1:]:
        assert_same_rows(result, results[0])
