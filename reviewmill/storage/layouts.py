"""Physical layouts of Parquet tables, applied the same way regardless of table size.

Rows are partitioned into directories by lookup value, so a lookup opens one directory and a load rewrites
only the affected ones. They are then range-partitioned and sorted by the lookup column and the serving
order. Files therefore cover disjoint key ranges, which enables data skipping with Parquet statistics, and
a hot product or day is spread over as many tasks and files as it needs.
"""

import datetime
import zlib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, substring

from reviewmill.functions.dates import date_literal
from reviewmill.functions.ordering import sort_columns

# Suitable up to tens of gigabytes. For larger tables, use one bucket per few gigabytes and daily partitions.
DEFAULT_BUCKETS = 8
DEFAULT_PERIOD = "month"
# Length of the ISO date prefix used as the partition value for each period.
PERIODS = {"year": 4, "month": 7, "day": 10}


@dataclass(frozen=True)
class TableLayout(ABC):
    """A table's lookup column, the sort order within each lookup value, and the partition ``grain``."""

    lookup: str
    order: tuple[str, ...] = ()
    grain: int | str = 1

    column: ClassVar[str]

    @abstractmethod
    def directory(self) -> Column:
        """Return an expression for a row's partition value."""

    @abstractmethod
    def directory_of(self, value) -> str:
        """Return the partition value for a lookup value."""

    def literal(self, value) -> Column:
        """Convert a lookup value to a literal column."""
        return lit(value)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition column."""
        return rows.withColumn(self.column, self.directory())

    def ranged(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and range-partition the rows by the storage sort order."""
        return self.placed(rows).repartitionByRange(*self.sort_order())

    def sort_order(self) -> list[Column]:
        """Return the sort columns. The partition column must be first, or Spark's writer re-sorts by it alone."""
        return sort_columns([self.column, self.lookup, *self.order])


@dataclass(frozen=True)
class HashBucketLayout(TableLayout):
    """Hash-partition an id into ``grain`` buckets; its cardinality is far too high for one directory per id."""

    grain: int = DEFAULT_BUCKETS

    column: ClassVar = "bucket"

    def directory(self) -> Column:
        return coalesce(
            crc32(col(self.lookup).cast("string")) % self.grain, lit(0)
        ).cast("string")

    def directory_of(self, value: str | int) -> str:
        return str(zlib.crc32(str(value).encode()) % self.grain)


@dataclass(frozen=True)
class DatePartitionLayout(TableLayout):
    """Partition by day, month or year, depending on ``grain``. Partition values sort chronologically."""

    grain: str = DEFAULT_PERIOD

    column: ClassVar = "period"

    def directory(self) -> Column:
        return substring(col(self.lookup).cast("string"), 1, PERIODS[self.grain])

    def directory_of(self, value: datetime.date) -> str:
        return value.isoformat()[: PERIODS[self.grain]]

    def literal(self, value: datetime.date) -> Column:
        return date_literal(value)
