"""Native Spark column expressions for operators that run entirely in the JVM."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


def word_count(text: Column) -> Column:
    """Count words delimited by spaces, tabs and line breaks."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words, preserving the original whitespace."""
    spaced_words = split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return array_join(F.slice(spaced_words, 1, num_words.cast("int")), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(
    numbers: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix sums. ``add`` must be commutative and associative, with identity 0.

    The stride doubles at each step, which costs O(n log n); appending to an array would cost O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: add(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (value, start, end), in code points with ``end`` exclusive.

    The pattern must not match the empty string.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            F.array()
        )

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)
