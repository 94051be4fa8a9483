"""Helpers for building small test inputs and inspecting query plans."""

import contextlib
import csv
import datetime
import io
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.columns import EXPORT_SCHEMA, REVIEW_COLUMNS, STRICT_SCHEMA


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(day_number)


def raw(
    review="R1",
    product="P1",
    customer="1",
    stars="5",
    date="2024-01-01",
    verified="1",
    body="fine",
) -> tuple:
    """Build a raw row matching ``EXPORT_SCHEMA``."""
    return review, product, customer, stars, date, verified, body


def make_strict_row(
    review="R1", product="P1", customer=1, stars=5, on=1, verified=True, body="fine"
) -> tuple:
    """Build a typed row matching ``STRICT_SCHEMA``, dated ``day(on)``."""
    return review, product, customer, stars, day(on), verified, body


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def make_export_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, EXPORT_SCHEMA, rows)


def make_strict_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, STRICT_SCHEMA, rows)


def to_csv_text(
    rows: Iterable[Sequence], header: Sequence[str] = REVIEW_COLUMNS, **dialect
) -> str:
    """Serialise export rows to CSV text in the given column order. Unknown columns are filled with ``x``."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, restval="x", extrasaction="ignore", **dialect
    )
    writer.writeheader()
    writer.writerows(dict(zip(REVIEW_COLUMNS, row)) for row in rows)
    return buffer.getvalue()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
