"""Approximate aggregations using bounded-size, mergeable sketches where exact counts are too expensive."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from reviewmill.operators.counters import COUNTERS, Counter
from reviewmill.operators.periods import join_periods
from reviewmill.scale.scratch import materialize

# 2**14 entries per distinct-count sketch give a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
# With this many ids tracked, a frequency is overestimated by at most 0.03% of the rows.
MAX_TRACKED_IDS = 10_000
# Midpoint between the share that must be reported (0.2%) and the share that must not (0.1%).
HEAVY_HITTER_MIN_SHARE = 0.0015
# Pre-merge per-partition sketches in this many groups to avoid merging them all in one task.
MERGE_GROUPS = 256

PERCENTILES = (25, 50, 75, 90, 99)
# The rank error of an approximate percentile is at most population / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def estimate_product_reviewers(strict_df: DataFrame) -> DataFrame:
    """Return the exact review count and approximate distinct customer count per product.

    A theta sketch keeps the smallest hashes, so it is compact and exact for the many products with few
    reviewers, and is unaffected by row order or duplicates.
    """
    reviewers = theta_sketch_estimate(theta_sketch_agg("customer_id", SKETCH_LOG_SIZE))
    return strict_df.groupBy("product_id").agg(
        count("*").alias("review_count"), reviewers.alias("reviewers")
    )


def build_daily_sketches(strict_df: DataFrame) -> DataFrame:
    """Return one row per day with its review count and HyperLogLog sketches of at most 16 KB each."""
    return strict_df.groupBy("review_date").agg(
        count("*").alias("review_count"),
        hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("reviewers"),
        hll_sketch_agg("product_id", SKETCH_LOG_SIZE).alias("products"),
    )


def estimate_period_distinct_counts(
    sketches: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count reviews and estimate distinct reviewers and products per period from ``build_daily_sketches``."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("reviewers", "products")
    )
    per_period = join_periods(sketches, periods).groupBy("period_id")
    merged = per_period.agg(F.sum("review_count").alias("review_count"), *estimates)
    return periods.select("period_id").join(merged, "period_id", "left").fillna(0)


def find_heavy_hitters(strict_df: DataFrame) -> DataFrame:
    """Find the ids that account for a large share of each counter's rows across all days, in one scan."""
    sketches = array([_frequency_sketch(counter) for counter in COUNTERS]).alias(
        "sketches"
    )
    partial_sketches = strict_df.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(sketches)
    merged = call_function("approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_IDS))
    # At most this many ids can reach the heavy-hitter threshold, even with overestimated counts.
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(int(2 / HEAVY_HITTER_MIN_SHARE))
    )
    per_counter = partial_sketches.select(inline("sketches")).groupBy(
        "counter", "id_column"
    )
    counters = per_counter.agg(
        F.sum("rows").alias("total_rows"), top_k.alias("frequent")
    )
    candidates = counters.select(
        "counter", "id_column", "total_rows", inline("frequent")
    )
    heavy_hitters = candidates.filter(
        col("item").isNotNull()
        & (col("count") >= HEAVY_HITTER_MIN_SHARE * col("total_rows"))
    )
    return heavy_hitters.select(
        "counter",
        when(col("id_column") == "product_id", col("item")).alias("product_id"),
        when(col("id_column") == "customer_id", col("item").try_cast("int")).alias(
            "customer_id"
        ),
        col("count").alias("estimated_count"),
        "total_rows",
    )


def estimate_activity_quantiles(
    by_product: DataFrame,
    by_customer: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of reviews per product, reviews per customer and review text length."""
    lengths = materialize(
        by_product.select(
            "product_id", length("review_body").cast("bigint").alias("value")
        )
    )
    measures = {
        "product_rows": lengths.groupBy("product_id").agg(count("*").alias("value")),
        "customer_rows": by_customer.groupBy("customer_id").agg(
            count("*").alias("value")
        ),
        "body_length": lengths.dropna(),
    }
    labeled_dfs = (
        df.select(lit(name).alias("measure"), "value") for name, df in measures.items()
    )
    measure_values = reduce(DataFrame.unionByName, labeled_dfs)
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    summaries = measure_values.groupBy("measure").agg(
        count("*").alias("population"), estimates.alias("estimate")
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    return summaries.select("measure", "population", inline(pairs)).select(
        "measure", "pct", "population", "estimate"
    )


def _frequency_sketch(counter: Counter) -> Column:
    included_id = when(counter.includes(), col(counter.id_column).cast("string"))
    return struct(
        lit(counter.name).alias("counter"),
        lit(counter.id_column).alias("id_column"),
        count(included_id).alias("rows"),
        call_function(
            "approx_top_k_accumulate", included_id, lit(MAX_TRACKED_IDS)
        ).alias("sketch"),
    )
