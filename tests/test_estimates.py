"""Tests comparing sketch estimates with exact counts on inputs that exceed sketch capacity."""

import datetime
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    lit,
    pmod,
    when,
    xxhash64,
)

from reviewmill.jobs.sketches import store_daily_sketches
from reviewmill.operators import estimates
from reviewmill.operators.counters import COUNTERS
from reviewmill.plans import estimates as queries
from reviewmill.plans.inputs_sql import BY_CUSTOMER, BY_PRODUCT, IN_PERIOD, STRICT
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import day, make_df, make_strict_df, make_strict_row

PERIOD_SCHEMA = "period_id bigint, date_from date, date_to date"


@pytest.fixture(scope="module")
def crowd(spark):
    """Return synthetic strict-profile reviews with IDs heavily skewed toward small values."""

    def generate_skewed_id(seed: int):
        return F.pow(1e8, pmod(xxhash64("id", lit(seed)), lit(10**9)) / 1e9).cast("int")

    return spark.range(300_000, numPartitions=4).select(
        when(col("id") % 3 == 0, "busy")
        .otherwise(generate_skewed_id(1).cast("string"))
        .alias("product_id"),
        when(col("id") % 50 != 0, generate_skewed_id(2)).alias("customer_id"),
        (col("id") % 7).cast("int").alias("star_rating"),
        date_add(lit(day(1)), (col("id") % 11).cast("int")).alias("review_date"),
        (col("id") % 4 != 0).alias("verified_purchase"),
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_reviewer_estimate_for_hot_product_ignores_duplicates(crowd):
    hot_product_df = crowd.filter(col("product_id") == "busy")
    exact = hot_product_df.agg(count_distinct("customer_id")).first()[0]
    baseline, duplicated = (
        estimates.estimate_product_reviewers(df).first()
        for df in (hot_product_df, hot_product_df.union(hot_product_df.repartition(3)))
    )
    assert exact > 2 * 2 ** estimates.SKETCH_LOG_SIZE and is_close(
        baseline.reviewers, exact
    )
    assert (duplicated.review_count, duplicated.reviewers) == (
        2 * baseline.review_count,
        baseline.reviewers,
    )


def test_reviewer_estimates_are_exact_at_low_cardinality(spark, awkward_data):
    exact_sql = f"SELECT product_id, count(*), count(DISTINCT customer_id) FROM ({STRICT}) GROUP BY ALL"
    assert_same_rows(
        queries.approx_product_reviewers(spark, awkward_data),
        fetch_sql_rows(awkward_data, exact_sql),
    )


def test_period_distinct_counts_are_within_tolerance(spark, awkward_data):
    exact_sql = f"""
        SELECT period_id, count(review_id), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM report_periods LEFT JOIN ({STRICT}) ON {IN_PERIOD} GROUP BY ALL ORDER BY ALL"""
    estimated = sorted(queries.approx_period_reviewers(spark, awkward_data).collect())
    for actual, expected in zip(
        estimated, fetch_sql_rows(awkward_data, exact_sql), strict=True
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_close, actual[2:], expected[2:])
        )


def test_period_distinct_counts_reflect_overwritten_day(spark, crowd, tmp_path):
    store_daily_sketches(crowd, str(tmp_path))
    table = store_daily_sketches(
        make_strict_df(spark, make_strict_row(customer=None, on=1)), str(tmp_path)
    )
    periods_df = make_df(
        spark, PERIOD_SCHEMA, [(1, None, day(1)), (2, day(2), datetime.date.max)]
    )
    overwritten_period, later_period = sorted(
        estimates.estimate_period_distinct_counts(table.read(), periods_df).collect()
    )
    later_reviews_df = crowd.filter(col("review_date") > day(1))
    exact = later_reviews_df.agg(
        F.count("*"), count_distinct("customer_id"), count_distinct("product_id")
    ).first()
    assert overwritten_period == (1, 1, 0, 1)
    assert later_period.review_count == exact[0] and all(
        map(is_close, later_period[2:], exact[1:])
    )


def test_heavy_hitters_satisfy_frequency_and_error_bounds(crowd, many_tasks):
    heavy_hitters = estimates.find_heavy_hitters(crowd).collect()
    for counter in COUNTERS:
        counts = (
            crowd.filter(counter.includes())
            .groupBy(counter.id_column)
            .count()
            .toArrow()
            .to_pydict()
        )
        exact, total = dict(zip(*counts.values())), sum(counts["count"])
        hitters_by_key = {
            row[counter.id_column]: row
            for row in heavy_hitters
            if row.counter == counter.name
        }
        assert len(exact) > estimates.MAX_TRACKED_IDS
        assert (
            set()
            < {key for key, count in exact.items() if count >= 0.002 * total}
            <= set(hitters_by_key)
        )
        for key, row in hitters_by_key.items():
            assert row.total_rows == total and exact[key] >= 0.001 * total
            assert abs(row.estimated_count - exact[key]) <= 0.001 * total


def test_empty_counters_have_no_heavy_hitters(spark):
    strict_df = make_strict_df(
        spark,
        make_strict_row(product="007", customer=None),
        make_strict_row(product="007", stars=3, verified=False),
    )
    assert estimates.find_heavy_hitters(strict_df).collect() == [
        ("product", "007", None, 2, 2)
    ]


def test_quantiles_are_within_rank_error_tolerance(spark, awkward_data):
    sql_by_measure = {
        "product_rows": f"SELECT count(*) FROM ({BY_PRODUCT}) GROUP BY product_id",
        "customer_rows": f"SELECT count(*) FROM ({BY_CUSTOMER}) GROUP BY customer_id",
        "body_length": f"SELECT length(review_body) FROM ({BY_PRODUCT}) WHERE review_body NOT NULL",
    }
    sorted_values = {
        measure: sorted(value for (value,) in fetch_sql_rows(awkward_data, sql))
        for measure, sql in sql_by_measure.items()
    }
    rows = queries.approx_activity_quantiles(spark, awkward_data).collect()
    assert len(rows) == len(sql_by_measure) * len(estimates.PERCENTILES)
    for measure, pct, population, estimate in rows:
        min_rank = bisect_left(sorted_values[measure], estimate) + 1
        max_rank = bisect_right(sorted_values[measure], estimate)
        tolerance = 0.001 * population + 1
        assert population == len(sorted_values[measure]) and min_rank <= max_rank
        assert min_rank - tolerance <= population * pct / 100 <= max_rank + tolerance
