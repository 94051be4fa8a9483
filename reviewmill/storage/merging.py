"""Tables that merge each load with the existing data instead of overwriting it."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewmill.operators.keyed import DedupSpec, deduplicate
from reviewmill.scale.joins import HotKeys, split_by_keys
from reviewmill.storage.layouts import TableLayout
from reviewmill.storage.tables import Table

# A partition is compacted once it has accumulated this many appends.
MAX_APPENDS = 12


class UpsertTable(Table):
    """A table with one row per key, where an incoming row replaces the existing one if it has higher precedence.

    The result is independent of load order, so late and replayed loads are merged like any other. A load
    may contain duplicate keys. Rows with a null key column cannot be looked up and are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: TableLayout,
        keying: DedupSpec,
    ):
        super().__init__(spark, path, schema, layout)
        self.keying = keying

    def load(
        self,
        rows: DataFrame,
        load_id: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Atomically delete the existing rows whose key is in ``deleted`` and upsert ``rows``.

        Only the incoming rows and the existing rows that may be replaced or deleted are shuffled.
        """
        key_columns = list(self.keying.key)
        rows = rows.select(self.columns).dropna(subset=key_columns)
        changes = (
            rows
            if deleted is None
            else rows.unionByName(deleted, allowMissingColumns=True)
        )
        affected_dirs = self._directories_of(changes)
        candidates, unchanged = split_by_keys(
            self._read(affected_dirs.__contains__), changes.select(key_columns)
        )
        if deleted is not None:
            candidates = candidates.join(deleted, key_columns, "left_anti")
        self._write(
            self.ranged_winners(rows, candidates), affected_dirs, load_id, unchanged
        )

    def ranged_winners(self, rows: DataFrame, existing: DataFrame) -> DataFrame:
        """Keep the highest-precedence row per key after the layout's range shuffle, which co-locates each key's rows.

        Only hot keys, which have too many duplicates for one task, are deduplicated first in a separate shuffle.
        """
        if hot_keys := HotKeys.among_distinct(rows, self.keying.key):
            rows = hot_keys.other_rows(rows).unionByName(
                deduplicate(hot_keys.hot_rows(rows), self.keying)
            )
        dedup_spec = replace(self.keying, key=(self.layout.column, *self.keying.key))
        return deduplicate(self.layout.ranged(rows.unionByName(existing)), dedup_spec)


class GroupOverwriteTable(Table):
    """A table where a load overwrites all rows for the lookup values it contains and leaves the rest unchanged."""

    def _take(self, rows: DataFrame, load_id: int | None) -> None:
        self.replace_rows(
            rows.select(self.layout.lookup).distinct(),
            self._worth_storing(rows),
            load_id,
        )

    def _worth_storing(self, rows: DataFrame) -> DataFrame:
        return rows


class CounterTable(GroupOverwriteTable):
    """A table of daily counts. To clear a day, load a row with a count of 0 for it; that row is not stored."""

    def _worth_storing(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col("review_count") > 0)


class AppendOnlyTable(Table):
    """A table that appends each load to the existing data."""

    def _take(self, rows: DataFrame, load_id: int | None) -> None:
        dirs_to_compact = {
            name
            for name, appends in Counter(self._directories()).items()
            if appends >= MAX_APPENDS
        }
        self._write(
            self.layout.ranged(rows),
            dirs_to_compact,
            load_id,
            self._read(dirs_to_compact.__contains__),
        )


class SummingTable(AppendOnlyTable):
    """An append-only table that sums its non-key columns on read, returning one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: TableLayout,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema, layout)
        self.key = key

    def _read(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        ]
        return (
            super()
            ._read(partition_filter)
            .groupBy(*self.key)
            .agg(*sums)
            .select(self.columns)
        )
