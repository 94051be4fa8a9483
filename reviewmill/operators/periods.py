"""Range joins between daily rows and reporting periods.

A period runs from ``date_from`` to ``date_to`` inclusive. A null bound is open-ended and a reversed
period is empty. Periods may overlap, and each is evaluated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    year,
)

from reviewmill.functions.dates import month_index
from reviewmill.scale.joins import salted_join

# Broadcast threshold in (period, month) rows, about 50 MB.
MAX_BROADCAST_MONTHS = 1_000_000


def join_periods(daily_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each row of ``daily_df`` to every period containing its ``review_date``, adding ``period_id``.

    A plain range join would compare every row with every period. Exploding each period into the
    months it overlaps allows an equi-join instead. Months are clamped to the range of all non-null
    bounds, which also limits the number of rows for open-ended periods.
    """
    start_month = _month_index("date_from")
    end_month = _month_index("date_to")
    period_stats = periods.agg(
        F.min(least(start_month, end_month)),
        F.max(greatest(start_month, end_month)),
        count("*"),
    ).first()
    min_month, max_month, period_count = (value or 0 for value in period_stats)

    month_range = sequence(
        coalesce(start_month, lit(min_month)), coalesce(end_month, lit(max_month))
    )
    period_months = periods.select(
        "period_id", "date_from", "date_to", explode(month_range).alias("month_no")
    )
    daily_with_month = daily_df.withColumn(
        "month_no",
        greatest(least(_month_index("review_date"), lit(max_month)), lit(min_month)),
    )
    if period_count * (max_month - min_month + 1) <= MAX_BROADCAST_MONTHS:
        candidates = daily_with_month.join(broadcast(period_months), "month_no")
    else:
        candidates = salted_join(
            daily_with_month, period_months, ["month_no"], spread=daily_df.columns
        )

    review_date = col("review_date")
    in_period = review_date.between(
        coalesce("date_from", review_date), coalesce("date_to", review_date)
    )
    return candidates.filter(in_period).select("period_id", *daily_df.columns)


def sum_counts_by_period(
    counts: DataFrame, id_column: str, periods: DataFrame
) -> DataFrame:
    """Sum daily counts by period and id, and count the days with reviews.

    An id has at most one row per day, so its rows fit in one task. Repartitioning by id before the
    period join fans out the rows lets the aggregation run without another shuffle.
    """
    per_period = join_periods(counts.repartition(id_column), periods).groupBy(
        "period_id", id_column
    )
    return per_period.agg(
        F.sum("review_count").alias("review_count"), count("*").alias("active_days")
    )


def _month_index(date: str) -> Column:
    return month_index(year(date), month(date))
