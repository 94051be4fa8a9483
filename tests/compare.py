"""Helpers for comparing a DataFrame with DuckDB SQL results over the same data directory."""

import importlib
import importlib.util
import math
import os
from typing import NamedTuple, Self

import duckdb
from pyspark.sql import DataFrame, Row

from reviewmill.plans.catalog import Query
from reviewmill.sources.datasets import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Result(NamedTuple):
    """A collected DataFrame: its data types keyed by column name, and all of its rows."""

    types: dict[str, str]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(dict(df.dtypes), df.collect())


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: Result, data_dir: str, sql: str) -> None:
    """Assert that column names, column order, non-array types and all rows match the DuckDB result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert list(result.types) == expected.columns
        for (name, dtype), expected_dtype in zip(result.types.items(), expected.types):
            if not dtype.startswith("array"):
                assert dtype == _SPARK_TYPES[str(expected_dtype)], name
        assert_same_rows(result.rows, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (Row, tuple, list)) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
