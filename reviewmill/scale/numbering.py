"""Row numbering within groups that avoids processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reviewmill.functions.ordering import sort_columns
from reviewmill.scale.joins import HotKeys
from reviewmill.scale.scratch import materialize


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group, choosing the strategy by group size."""
    hot_keys = HotKeys.measure(df, group_by)
    small_groups = number_small_groups(
        hot_keys.other_rows(df), group_by, order_by, output_col
    )
    return (
        small_groups.unionByName(
            number_large_groups(hot_keys.hot_rows(df), group_by, order_by, output_col)
        )
        if hot_keys
        else small_groups
    )


def number_small_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers for any number of groups, each of which must fit in a single task."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(*sort_columns(order_by))
    )
    return df.withColumn(output_col, row_number.cast("bigint"))


def number_large_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers for at most ``MAX_HOT_KEYS`` groups of any size.

    Rows are range-partitioned, then sorted and counted within each partition. Only one summary row per
    group and partition is broadcast, with an offset that accounts for the group's rows in earlier
    partitions. The sorted rows are materialized because range boundaries are sampled and both sides
    of the join must see the same ones.
    """
    sort_keys = sort_columns([*group_by, *order_by])
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), "slot": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy(*group_by, "range_no").agg(
        count("*").alias("size"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy("range_no")
    )
    offset = (cumulative_count - col("last_slot")).alias("shift")
    joined_df = indexed_df.join(
        broadcast(
            partition_stats.select("range_no", "first_slot", "last_slot", offset)
        ),
        "range_no",
    )
    matched_df = joined_df.filter(
        col("slot").between(col("first_slot"), col("last_slot"))
    )
    return matched_df.select(
        *df.columns, (col("slot") + col("shift")).alias(output_col)
    )


def number_rows_globally(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame."""
    single_group_df = df.withColumn("everything", lit(0))
    return number_large_groups(
        single_group_df, ["everything"], order_by, output_col
    ).drop("everything")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their rank in ``place``. Ties past the limit are dropped.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each partition before the
    shuffle. Larger limits lose that optimization, so they use the skew-aware ``number_rows`` instead.
    """
    validate_limit(limit)
    if limit <= _get_window_group_limit_threshold(df):
        window = Window.partitionBy(*group_by).orderBy(*sort_columns(order_by))
        return df.withColumn("place", F.row_number().over(window)).filter(
            col("place") <= limit
        )
    top_df = number_rows(df, group_by, order_by, "place").filter(col("place") <= limit)
    return top_df.withColumn("place", col("place").cast("int"))


def validate_limit(limit: int) -> None:
    """Raise ``ValueError`` if ``limit`` is less than 1."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")


def split_by_row_limit(groups: DataFrame) -> list[tuple[DataFrame, int]]:
    """Split groups into those with a small ``row_limit`` and, if any, those with a large one.

    Each subset is returned with its maximum limit. Ranking them separately prevents a few large limits
    from disabling the pre-shuffle limit in ``top_per_group`` for all other groups.
    """
    is_small = col("row_limit") <= _get_window_group_limit_threshold(groups)
    max_small_limit, max_large_limit = groups.agg(
        *(
            F.max(when(condition, col("row_limit")))
            for condition in (is_small, ~is_small)
        )
    ).first()
    return [
        (groups.filter(is_small), max_small_limit or 1),
        *([(groups.filter(~is_small), max_large_limit)] if max_large_limit else []),
    ]


def _get_window_group_limit_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
