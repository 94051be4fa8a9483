"""Join utilities for skewed keys.

Aggregations need no skew handling, since Spark partially aggregates each key before the shuffle. Joins
have no such step, and adaptive query execution does not split a join that reads directly from an
aggregate. These utilities detect hot keys, salt their rows, and replicate the matching rows on the
other side once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from reviewmill.scale.scratch import materialize_if_nonempty

# Target number of rows per salt. A key with more rows than this is hot.
ROWS_PER_SALT = 100_000
MIN_ROWS_PER_SALT = 100
MAX_SALTS = 20_000
# Caps the broadcast hot key list. Any key past the cap is joined unsalted and has under 1/20,000 of the rows.
MAX_HOT_KEYS = 20_000
# Number of hash buckets in ``HotKeys.among_distinct``. Enough to prune most keys for up to 1.5 billion rows.
COUNTED_SLOTS = 2**14

# Number of 64-bit words in the Bloom filter that ``split_by_keys`` broadcasts. It takes about 100 MB with all
# words in use, and still rejects 75% of non-matching rows at 40 million keys.
FILTER_WORDS = 2**21


class HotKeys:
    """Join keys with too many rows for one task, detected once and reusable across joins.

    ``key_counts`` has one row per key with its row count. The counts only affect load balancing,
    never the join result. If there are no hot keys, joins are not salted.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        on: Sequence[str],
        row_count: Column,
        rows_per_salt: int | None = None,
    ):
        rows_per_salt = rows_per_salt or ROWS_PER_SALT
        top_keys = (
            key_counts.filter(row_count > rows_per_salt)
            .orderBy(row_count.desc())
            .limit(MAX_HOT_KEYS)
        )
        num_salts = least(ceil(row_count / rows_per_salt), lit(MAX_SALTS)).cast("int")
        hot_keys = top_keys.select(
            *(col(name).alias(f"hot_{name}") for name in on), num_salts.alias("salts")
        )
        # Materialize so that both sides of a join see the same hot keys, even when a task is retried.
        self._hot = materialize_if_nonempty(hot_keys)
        self._on = list(on)

    @classmethod
    def measure(
        cls, rows: DataFrame, on: Sequence[str], rows_per_salt: int | None = None
    ) -> HotKeys:
        """Detect hot keys by counting rows per key. Scans the key columns once."""
        return cls(rows.groupBy(*on).count(), on, col("count"), rows_per_salt)

    @classmethod
    def among_distinct(cls, rows: DataFrame, on: Sequence[str]) -> HotKeys:
        """Detect hot keys among mostly unique keys, where ``measure`` would shuffle every key.

        A key can be hot only if its hash bucket is, so rows are counted per bucket first.
        """
        keys = rows.select(
            *on, pmod(xxhash64(*on), lit(COUNTED_SLOTS)).alias("key_slot")
        )
        hot_buckets = (
            keys.groupBy("key_slot").count().filter(col("count") > ROWS_PER_SALT)
        )
        return cls.measure(
            keys.join(broadcast(hot_buckets), "key_slot", "left_semi"), on
        )

    def __bool__(self) -> bool:
        return self._hot is not None

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of ``salt`` and ``copy``."""
        return [*self._on, "salt"] if self else self._on

    def join(
        self,
        rows: DataFrame,
        right_df: DataFrame,
        spread: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner, left outer, left semi or left anti join.

        ``spread`` names columns whose values vary among rows with the same key.
        """
        return (
            self.salt(rows, spread)
            .join(self.copy(right_df), self.join_columns, how)
            .drop("salt")
        )

    def salt(self, rows: DataFrame, spread: Sequence[str]) -> DataFrame:
        """Salt the skewed side with a hash of ``spread``, which is deterministic across task retries."""
        return (
            self._with_salt(rows, pmod(xxhash64(*spread), "salts").cast("int"))
            if self
            else rows
        )

    def copy(self, right_df: DataFrame) -> DataFrame:
        """Replicate each right-side row once per salt of its key."""
        return (
            self._with_salt(right_df, explode(sequence(lit(0), col("salts") - 1)))
            if self
            else right_df
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._matched(rows, "left_semi") if self else rows.limit(0)

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._matched(rows, "left_anti") if self else rows

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            self._matched(rows, "left")
            .fillna({"salts": 1})
            .select(*rows.columns, salt.alias("salt"))
        )

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        join_condition = [col(name).eqNullSafe(col(f"hot_{name}")) for name in self._on]
        return rows.join(broadcast(self._hot), join_condition, how)


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``right_df``, salting the hot keys of ``rows`` to distribute them across tasks."""
    return HotKeys.measure(rows, on).join(rows, right_df, spread, how)


def compute_hot_key_threshold(rows: DataFrame) -> int:
    """Return the average rows per shuffle partition, clamped for use as a hot key threshold. Triggers a count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(rows.count() // num_partitions, MIN_ROWS_PER_SALT), ROWS_PER_SALT)


def auto_salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted join with the hot key threshold derived from the average shuffle partition size.

    Intended for materialized inputs, which are cheap to count.
    """
    return HotKeys.measure(rows, on, compute_hot_key_threshold(rows)).join(
        rows, right_df, spread, how
    )


def with_group_aggregates(
    rows: DataFrame, on: Sequence[str], spread: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window function, this needs no task to hold a whole group."""
    return salted_join(rows, rows.groupBy(*on).agg(*agg_exprs), on, spread)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    The key columns must have the same names and types in both DataFrames. The keys are reduced to a
    bounded-size Bloom filter, so the false positive rate grows with the number of keys. All rows of a
    false positive key count as possible matches, and the caller's result must not depend on which
    side they end up on.
    """
    word_index = pmod(xxhash64(*keys.columns), lit(FILTER_WORDS))
    key_hash = F.hash(*keys.columns)
    one = lit(1).cast("bigint")
    # Only the lowest six bits of the shift amount are used.
    first_bit, second_bit = (
        call_function("shiftleft", one, shift)
        for shift in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("filter_word_no")).agg(
            bit_or(mask).alias("filter_word")
        )
    )
    might_contain = (col("filter_word_no") == word_index) & (
        col("filter_word").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return only the possible matches from ``split_by_keys``, which may include false positives."""
    return split_by_keys(rows, keys)[0]


def broadcast_calendar(calendar_df: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame of daily or monthly values.

    Dates are limited to the years 1 to 9999, so there are under 3.7 million days regardless of data size.
    """
    return broadcast(calendar_df)
