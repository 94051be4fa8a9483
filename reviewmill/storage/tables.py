"""Copy-on-write Parquet tables: a load rewrites only the affected partitions, so a read is a plain scan.

A load is one Spark write to a new ``version`` folder, committed by a small state file that lists the table's
current partition directories. A failed load therefore changes nothing. A table supports one writer at a time.
"""

import datetime
import json
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reviewmill.scale.compression import HIGH_COMPRESSION_OPTIONS
from reviewmill.scale.folders import Folder
from reviewmill.scale.joins import prefilter, salted_join, split_by_keys
from reviewmill.storage.layouts import TableLayout

# The value of ``last_load`` until a load with an id is committed.
NO_LOAD_ID = -1

_STATE_FILE = "_current.json"


class Table:
    """A table that is fully overwritten by each load. It keeps the partition grain of its first write.

    Loads may have ids increasing from 0. An already committed load is skipped, which makes job restarts
    and replayed micro-batches idempotent. An out-of-order load raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: TableLayout
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._declared_layout = layout

    @cached_property
    def columns(self) -> list[str]:
        """Names of the table's columns."""
        return StructType.fromDDL(self.schema).names

    @cached_property
    def layout(self) -> TableLayout:
        """The table's physical layout, using the stored partition grain."""
        return replace(self._declared_layout, grain=self._state()["grain"])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all rows. The snapshot remains readable after later loads until the table is purged."""
        return self._read(lambda name: True)

    def find(self, *values) -> DataFrame:
        """Return the rows matching any of the lookup values. Only their partitions are listed and read."""
        rows = self._read(set(map(self.layout.directory_of, values)).__contains__)
        return rows.filter(
            col(self.layout.lookup).isin(list(map(self.layout.literal, values)))
        )

    def between(self, start: datetime.date, end: datetime.date) -> DataFrame:
        """Read a date-partitioned table from ``start`` to ``end`` inclusive, pruning partitions like ``find``."""
        rows = self._read(
            lambda name: self.layout.directory_of(start)
            <= name
            <= self.layout.directory_of(end)
        )
        return rows.filter(
            col(self.layout.lookup).between(
                self.layout.literal(start), self.layout.literal(end)
            )
        )

    def load(self, rows: DataFrame, load_id: int | None = None) -> None:
        """Load the rows atomically."""
        if self.needs_load(load_id):
            self._take(rows.select(self.columns), load_id)

    def replace_rows(
        self, keys: DataFrame, rows: DataFrame | None = None, load_id: int | None = None
    ) -> None:
        """Atomically delete the existing rows that match ``keys`` on all of its columns, and insert ``rows``."""
        if self.needs_load(load_id):
            affected_dirs = self._directories_of(
                keys
                if self.layout.lookup in keys.columns
                else prefilter(self.read(), keys)
            )
            candidates, unchanged = split_by_keys(
                self._read(affected_dirs.__contains__), keys
            )
            unmatched = (
                salted_join(candidates, keys, keys.columns, self.columns, "left_anti")
                if affected_dirs
                else candidates
            )
            changed = (
                unmatched
                if rows is None
                else unmatched.unionByName(rows.select(self.columns))
            )
            self._write(self.layout.ranged(changed), affected_dirs, load_id, unchanged)

    def last_load(self) -> int:
        """Return the highest committed load id."""
        return self._state()["last_load"]

    def needs_load(self, load_id: int | None) -> bool:
        """Return whether this load still needs to be applied; a load without an id always does."""
        if load_id is None:
            return True
        if load_id < 0:
            raise ValueError(f"loads are numbered from 0, not {load_id}")
        state = self._state()
        if any(lower < load_id < upper for lower, upper in state["gaps"]):
            raise ValueError(
                f"load {load_id} comes too late: {self.folder.path} has load {state['last_load']}"
            )
        return load_id > state["last_load"]

    def compact(self) -> None:
        """Rewrite the table so that its files cover disjoint key ranges again after many loads."""
        self._write(self.layout.ranged(self.read()), self._directories(), None)

    def purge(self) -> list[str]:
        """Delete this run's superseded and uncommitted files, and return the paths of those left by earlier runs."""
        state, remaining_paths = self._state(), []
        for version in self._versions():
            folder = self.folder.child(version)
            active_dirs = {
                path.partition("/")[2]
                for path in state["directories"]
                if path.startswith(f"{version}/")
            }
            if active_dirs or version == state["version"]:
                stale_dirs = [
                    name
                    for name in folder.names()
                    if "=" in name and name not in active_dirs
                ]
                remaining_paths += [
                    folder.child(name).path
                    for name in stale_dirs
                    if not folder.remove_own(name)
                ]
            elif not folder.remove_own():
                remaining_paths.append(folder.path)
        return remaining_paths

    def _take(self, rows: DataFrame, load_id: int | None) -> None:
        self._write(self.layout.ranged(rows), self._directories(), load_id)

    def _versions(self) -> list[str]:
        return [
            name
            for name in reversed(self.folder.names())
            if name.startswith("version=")
        ]

    def _state(self) -> dict:
        for version in self._versions():
            if self.folder.has(f"{version}/{_STATE_FILE}"):
                return json.loads(self.folder.read_text(f"{version}/{_STATE_FILE}"))
        grain = self._declared_layout.grain
        return {
            "version": "",
            "grain": grain,
            "last_load": NO_LOAD_ID,
            "gaps": [],
            "directories": {},
        }

    def _directories(self) -> list[str]:
        """Return each current partition value, once for every version that contributes to it."""
        return list(self._state()["directories"].values())

    def _directories_of(self, rows: DataFrame) -> set[str]:
        existing = set(self._directories())
        return existing and existing & {
            name
            for (name,) in rows.select(self.layout.directory()).distinct().collect()
        }

    def _read(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{path}"
            for path, name in self._state()["directories"].items()
            if partition_filter(name)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        nulls = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(self.schema)
        ]
        return self.spark.range(1).limit(0).select(nulls)

    def _write(
        self,
        partitioned: DataFrame,
        replaced_dirs: Collection[str],
        load_id: int | None,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Commit rows from ``layout.ranged``, copying ``unchanged`` rows of replaced partitions without a shuffle."""
        state, latest_version = self._state(), next(iter(self._versions()), "version=0")
        version = f"version={int(latest_version.partition('=')[2]) + 1:09d}"
        folder = self.folder.child(version)
        folder.claim()
        rows = (
            partitioned.unionByName(self.layout.placed(unchanged))
            if replaced_dirs and unchanged is not None
            else partitioned
        )
        sorted_rows = rows.select(
            *self.columns, self.layout.column
        ).sortWithinPartitions(self.layout.sort_order())
        sorted_rows.write.options(**HIGH_COMPRESSION_OPTIONS).partitionBy(
            self.layout.column
        ).parquet(folder.path)

        retained_dirs = {
            path: name
            for path, name in state["directories"].items()
            if name not in replaced_dirs
        }
        new_dirs = {
            f"{version}/{entry}": entry.partition("=")[2]
            for entry in folder.names()
            if "=" in entry
        }
        state |= {
            "version": version,
            "grain": self.layout.grain,
            "directories": retained_dirs | new_dirs,
        }
        if load_id is not None and load_id > state["last_load"]:
            new_gaps = (
                [[state["last_load"], load_id]]
                if load_id > state["last_load"] + 1
                else []
            )
            state |= {"last_load": load_id, "gaps": state["gaps"] + new_gaps}
        folder.write_text(_STATE_FILE, json.dumps(state))
