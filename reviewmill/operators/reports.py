"""Reports per product, customer and calendar period.

Rows are aggregated by day or month before applying window functions, so window partition size is
bounded by the date range, regardless of how many reviews a product or customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from reviewmill.functions.dates import month_index
from reviewmill.functions.values import STARS, is_high, is_low
from reviewmill.scale.joins import broadcast_calendar

# A burst is a day with at least this many low ratings ...
BURST_MIN_RATINGS = 3
# ... and more than this many times the daily mean over the lookback window.
BURST_FACTOR = 3
BURST_PRIOR_DAYS = 28

_REVIEW_COUNT_COLUMNS = ("review_count", "verified_count", "low_count", "high_count")
_GRAINS = ("day", "month", "year", "all")


def build_volume_rollup(strict_df: DataFrame) -> DataFrame:
    """Roll up review counts, exact distinct customer and product counts, and mean rating at four grains."""
    product_days = strict_df.groupBy("product_id", "review_date").agg(
        *_review_count_aggs(), _rating_sum()
    )
    customer_days = strict_df.select("customer_id", "review_date").dropna().distinct()
    product_stats = _aggregate_by_grain(
        product_days, "product_id", "products", [*_REVIEW_COUNT_COLUMNS, "rating_sum"]
    )
    customer_stats = _aggregate_by_grain(customer_days, "customer_id", "customers", [])
    metric_columns = [*_REVIEW_COUNT_COLUMNS, "customers", "products"]
    combined = product_stats.unionByName(
        customer_stats, allowMissingColumns=True
    ).fillna(0)
    return combined.groupBy("grain", "period_start").agg(
        *_sums(metric_columns), _avg_rating()
    )


def build_product_scorecard(by_product: DataFrame) -> DataFrame:
    """Summarize each product's star distribution, mean rating, reviewers, and first, last and peak dates."""
    stars = col("star_rating")
    count_aggs = {
        "review_count": F.count("*"),
        **{f"stars_{star}": count_if(stars == star) for star in STARS},
        "stars_other": count_if(~stars.isin(*STARS)),
        "verified_count": count_if("verified_purchase"),
    }
    daily_stats = by_product.groupBy("product_id", "review_date").agg(
        *(count.alias(name) for name, count in count_aggs.items()), _rating_sum()
    )
    product_stats = daily_stats.groupBy("product_id").agg(
        *_sums(count_aggs),
        _avg_rating(),
        *_first_and_last_date(),
        min_by("review_date", struct(-col("review_count"), "review_date")).alias(
            "peak_date"
        ),
    )
    reviewer_counts = by_product.groupBy("product_id").agg(
        count_distinct("customer_id").alias("reviewers")
    )
    return product_stats.join(reviewer_counts, "product_id").select(
        "product_id",
        *count_aggs,
        "avg_rating",
        "reviewers",
        "first_date",
        "last_date",
        "peak_date",
    )


def build_customer_scorecard(by_customer: DataFrame) -> DataFrame:
    """Summarize each customer's review counts, mean rating, products, active days and longest daily streak."""
    daily_stats = by_customer.groupBy("customer_id", "review_date").agg(
        *_review_count_aggs(), _rating_sum()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("review_date")
    is_consecutive = (
        datediff("review_date", lag("review_date").over(customer_window)) == 1
    )
    streak_starts = daily_stats.withColumn(
        "run_start", when(is_consecutive, None).otherwise(col("review_date"))
    )
    streaks = streak_starts.withColumn(
        "streak", datediff("review_date", F.max("run_start").over(customer_window)) + 1
    )
    customer_stats = streaks.groupBy("customer_id").agg(
        *_sums(_REVIEW_COUNT_COLUMNS),
        _avg_rating(),
        F.count("*").alias("active_days"),
        *_first_and_last_date(),
        F.max("streak").cast("bigint").alias("longest_streak"),
    )
    product_counts = by_customer.groupBy("customer_id").agg(
        count_distinct("product_id").alias("products")
    )
    activity_columns = (
        "products",
        "active_days",
        "first_date",
        "last_date",
        "longest_streak",
    )
    return customer_stats.join(product_counts, "customer_id").select(
        "customer_id", *_REVIEW_COUNT_COLUMNS, "avg_rating", *activity_columns
    )


def compute_monthly_growth(trends: DataFrame) -> DataFrame:
    """Add month-over-month growth, a running total and share of the monthly total to dated monthly counts."""
    count = col("monthly_review_count")
    monthly_df = trends.withColumn("month_no", month_index(col("year"), col("month")))
    # The inner join also drops rows with a null month.
    totals = broadcast_calendar(
        monthly_df.groupBy("month_no").agg(F.sum(count).alias("month_total"))
    )
    product_window = Window.partitionBy("product_id").orderBy("month_no")
    previous_count = coalesce(
        F.sum(count).over(product_window.rangeBetween(-1, -1)), lit(0)
    )
    return monthly_df.join(totals, "month_no").select(
        *trends.columns,
        previous_count.alias("previous_count"),
        try_divide(count - previous_count, previous_count).alias("growth"),
        F.sum(count).over(product_window).alias("running_total"),
        (count / col("month_total")).alias("month_share"),
    )


def detect_low_rating_bursts(strict_df: DataFrame) -> DataFrame:
    """Find days when a product's low-rating count spikes relative to the previous four weeks."""
    daily_stats = (
        strict_df.filter(is_low())
        .groupBy("product_id", "review_date")
        .agg(
            F.count("*").alias("low_count"),
            count_distinct("customer_id").alias("raters"),
            count_if(~col("verified_purchase")).alias("unverified_count"),
        )
    )
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("review_date"))
        .rangeBetween(-BURST_PRIOR_DAYS, -1)
    )
    with_baseline = daily_stats.withColumn(
        "prior_count", coalesce(F.sum("low_count").over(lookback_window), lit(0))
    )
    low_count = col("low_count")
    prior_count = col("prior_count")
    bursts = with_baseline.filter(
        (low_count >= BURST_MIN_RATINGS)
        & (BURST_PRIOR_DAYS * low_count > BURST_FACTOR * prior_count)
    )
    return bursts.select(
        "product_id",
        "review_date",
        "low_count",
        "prior_count",
        "raters",
        "unverified_count",
    )


def _aggregate_by_grain(
    daily_df: DataFrame, id_column: str, distinct_alias: str, sum_columns: list[str]
) -> DataFrame:
    """For each day and grain, sum ``sum_columns`` and count the ids first seen in the period on that day.

    Counting an id only on its first day in a period makes exact distinct counts additive across days.
    """
    id_window = Window.partitionBy(id_column).orderBy("review_date")
    with_last_seen = daily_df.withColumn(
        "last_seen", lag("review_date").over(id_window)
    )
    new_id_counts, period_structs = [], []
    for grain in _GRAINS:
        start = _period_start(grain)
        new_id_counts.append(
            count_if(isnull("last_seen") | (col("last_seen") < start)).alias(grain)
        )
        period_structs.append(
            struct(
                lit(grain).alias("grain"),
                start.alias("period_start"),
                col(grain).alias(distinct_alias),
            )
        )
    daily_stats = with_last_seen.groupBy("review_date").agg(
        *new_id_counts, *_sums(sum_columns)
    )
    return daily_stats.select(inline(array(period_structs)), *sum_columns)


def _period_start(grain: str) -> Column:
    if grain == "all":
        return lit(None).cast("date")
    return col("review_date") if grain == "day" else trunc("review_date", grain)


def _review_count_aggs() -> list[Column]:
    counts = (
        F.count("*"),
        count_if("verified_purchase"),
        count_if(is_low()),
        count_if(is_high()),
    )
    return [count.alias(name) for name, count in zip(_REVIEW_COUNT_COLUMNS, counts)]


def _rating_sum() -> Column:
    return F.sum("star_rating").alias("rating_sum")


def _avg_rating() -> Column:
    return (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating")


def _first_and_last_date() -> list[Column]:
    return [
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    ]


def _sums(column_names) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]
