"""Top-N rankings over daily counts. Each uses a total order, so results never depend on partitioning."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode, lag, when

from reviewmill.operators.counters import Counter
from reviewmill.operators.periods import sum_counts_by_period
from reviewmill.scale.numbering import split_by_row_limit, top_per_group

# Default number of rows in a ranking.
DEFAULT_LIMIT = 10


def rank_top_per_day(
    counts: DataFrame, counter: Counter, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top ``limit`` ids for each day in ``counts``."""
    top_n = top_per_group(counts, ["review_date"], counter.order, limit)
    return top_n.select("review_date", "place", counter.id_column, "review_count")


def rank_top_per_period(
    counts: DataFrame, counter: Counter, periods: DataFrame
) -> DataFrame:
    """Return the top ids for each period, ranked by their summed daily counts.

    A period's ``row_limit`` caps its ranking: null uses the default, and a value below 1 returns no rows.
    """
    requested_periods = periods.fillna({"row_limit": DEFAULT_LIMIT}).filter(
        col("row_limit") >= 1
    )

    def rank_periods(period_subset: DataFrame, limit: int) -> DataFrame:
        totals = sum_counts_by_period(counts, counter.id_column, period_subset).drop(
            "active_days"
        )
        return top_per_group(totals, ["period_id"], counter.order, limit)

    top_n = reduce(
        DataFrame.unionByName,
        (rank_periods(*split) for split in split_by_row_limit(requested_periods)),
    )
    with_limits = top_n.join(
        requested_periods.select("period_id", "row_limit"), "period_id"
    )
    within_limit = with_limits.filter(col("place") <= col("row_limit"))
    return within_limit.select("period_id", "place", counter.id_column, "review_count")


def rank_top_per_rolling_window(
    counts: DataFrame,
    counter: Counter,
    window_days: int = 7,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top ids per rolling window of ``window_days`` days, with their rank in the previous window."""
    window_ends = explode(
        array([date_add("review_date", offset) for offset in range(window_days)])
    )
    # An id has at most one row per day. Repartition before the explode fans the rows out into windows.
    exploded = counts.repartition(counter.id_column).withColumn(
        "window_end", window_ends
    )
    totals = exploded.groupBy("window_end", counter.id_column).agg(
        F.sum("review_count").alias("review_count")
    )
    top_n = top_per_group(totals, ["window_end"], counter.order, limit)

    id_window = Window.partitionBy(counter.id_column).orderBy("window_end")
    ranked_previous_day = lag("window_end").over(id_window) == date_sub("window_end", 1)
    previous_rank = when(ranked_previous_day, lag("place").over(id_window)).alias(
        "previous_place"
    )
    return top_n.select(
        "window_end", "place", counter.id_column, "review_count", previous_rank
    )
