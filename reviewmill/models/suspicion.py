"""Rank customers for moderation by an anomaly score of their rating behaviour."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from reviewmill.scale.numbering import number_rows_globally
from reviewmill.scale.scratch import materialize

# Prior weight, in reviews, that smooths shares toward the global rate so small samples are not flagged.
SMOOTHING_PRIOR_COUNT = 5

_COUNT_COLUMNS = (
    "review_count",
    "unverified_count",
    "low_count",
    "high_count",
    "active_days",
)


def build_moderation_queue(customer_days: DataFrame) -> DataFrame:
    """Return each customer's counts, anomaly ``score``, main ``reason`` and ``queue_place``.

    The four signals are z-scores of the shares of low-rated, high-rated and unverified reviews, and of
    reviews that were not the customer's first of the day. The score is the L2 norm of these signals,
    each clipped at zero, so a low value in one signal cannot offset a high value in another.
    """
    customers = materialize(
        customer_days.groupBy("customer_id").agg(
            F.sum("reviews").alias("review_count"),
            F.sum(col("reviews") - col("verified")).alias("unverified_count"),
            F.sum("hater").alias("low_count"),
            F.sum("backer").alias("high_count"),
            F.count("*").alias("active_days"),
        )
    )
    counts = {
        "low_ratings": col("low_count"),
        "high_ratings": col("high_count"),
        "unverified": col("unverified_count"),
        "same_day_bursts": col("review_count") - col("active_days"),
    }
    signals = customers.withColumns(_clipped_z_scores(customers, counts))
    score = F.round(sqrt(reduce(add, (col(name) ** 2 for name in counts))), 6)
    top_signal = greatest(
        *(struct(col(name).alias("size"), lit(name).alias("name")) for name in counts)
    )
    reason = when(score > 0, top_signal["name"])
    scored = signals.select(
        "customer_id", *_COUNT_COLUMNS, score.alias("score"), reason.alias("reason")
    )
    return number_rows_globally(scored, ["-score", "customer_id"], "queue_place")


def _clipped_z_scores(
    customers: DataFrame, counts: dict[str, Column]
) -> dict[str, Column]:
    """Return a z-score expression for each signal's smoothed share, with negative values clipped to 0."""
    review_count = col("review_count")
    global_rates = customers.agg(
        *(F.sum(count) / F.sum(review_count) for count in counts.values())
    ).first()
    shares = [
        (count + SMOOTHING_PRIOR_COUNT * (rate or 0.0))
        / (review_count + SMOOTHING_PRIOR_COUNT)
        for count, rate in zip(counts.values(), global_rates)
    ]
    share_stats = customers.agg(
        *(struct(avg(share), stddev_pop(share)) for share in shares)
    ).first()
    return {
        name: (
            greatest((share - mean) / stddev, lit(0.0))
            if (stddev or 0) > 1e-9
            else lit(0.0)
        )
        for name, share, (mean, stddev) in zip(counts, shares, share_stats)
    }
