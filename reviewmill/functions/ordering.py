"""Sort orders as plain data, so that tables can declare them before a session exists."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc


def sort_columns(order: Iterable[str]) -> list[Column]:
    """Sort expressions for column names; a leading minus means descending."""
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in order]
