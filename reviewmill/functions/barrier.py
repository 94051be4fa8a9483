"""Predicate pushdown barrier that prevents filters from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator to block predicate pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parsed
    column that is also filtered on is parsed twice. Filters on a generator's output are not pushed down.
    """
    return explode(array(column))
