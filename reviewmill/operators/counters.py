"""The four daily counters over strictly cleaned reviews. Duplicates are counted and zero counts are omitted."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from reviewmill.functions.values import is_high, is_low
from reviewmill.operators.keyed import filter_known_customers


@dataclass(frozen=True)
class Counter:
    """Definition of a daily counter: its grouping id, row predicate, serving table and request route."""

    name: str
    id_column: str
    counts: Callable[[], Column]
    table: str
    route: str

    @property
    def order(self) -> tuple[str, str]:
        """Ranking order: highest count first, ties by ascending id."""
        return "-review_count", self.id_column

    def includes(self) -> Column:
        """Return a predicate for the strictly cleaned rows that contribute to this counter."""
        return col(self.id_column).isNotNull() & self.counts()


PRODUCT = Counter(
    "product",
    "product_id",
    lambda: lit(True),
    "product_review_counts_by_date",
    "most_reviewed",
)
VERIFIED = Counter(
    "verified",
    "customer_id",
    lambda: col("verified_purchase"),
    "customer_verified_review_counts_by_date",
    "most_productive",
)
LOW_RATER = Counter(
    "hater", "customer_id", is_low, "customer_haters_by_date", "most_haters"
)
HIGH_RATER = Counter(
    "backer", "customer_id", is_high, "customer_backers_by_date", "most_backers"
)

CUSTOMER_COUNTERS = (VERIFIED, LOW_RATER, HIGH_RATER)
COUNTERS = (PRODUCT, *CUSTOMER_COUNTERS)

ID_COLUMNS = ("product_id", "customer_id")
# Unique key of the ``compute_all_counters`` output.
COUNTER_KEY = ("counter", "review_date", *ID_COLUMNS)


def compute_daily_counts(reviews: DataFrame, counter: Counter) -> DataFrame:
    """Compute ``review_count`` per day and id for a single counter."""
    matching = reviews.filter(counter.includes())
    return matching.groupBy("review_date", counter.id_column).agg(
        count("*").alias("review_count")
    )


def aggregate_counters(
    reviews: DataFrame, counters: Sequence[Counter], per: Sequence[str] = ()
) -> DataFrame:
    """Compute several counters in one scan and one shuffle, with one column named after each counter.

    Each row covers one day and one id; counters keyed on the other id column are 0. Each day also has
    rows with all ids null, so the day is represented even for a counter with no matching reviews.
    ``per`` lists additional grouping columns, such as ``load_seq``.
    """
    day_key = [*per, "review_date"]
    masked_ids = {
        name: when(
            reduce(or_, (col(c.name) for c in counters if c.id_column == name)),
            col(name),
        )
        for name in dict.fromkeys(counter.id_column for counter in counters)
    }
    flagged = reviews.withColumns(
        {counter.name: counter.counts() for counter in counters}
    ).withColumns(masked_ids)
    groups = flagged.groupingSets(
        [day_key, *([*day_key, name] for name in masked_ids)], *day_key, *masked_ids
    )
    counts = groups.agg(
        *(count_if(counter.name).alias(counter.name) for counter in counters)
    )
    return counts.withColumns(
        {c.name: when(isnull(c.id_column), 0).otherwise(col(c.name)) for c in counters}
    )


def select_counter(counts: DataFrame, counter: Counter) -> DataFrame:
    """Extract one counter from ``aggregate_counters``: its daily counts plus zero-count rows for every day."""
    has_no_id = reduce(
        and_, (isnull(name) for name in ID_COLUMNS if name in counts.columns)
    )
    counter_rows = counts.filter((col(counter.name) > 0) | has_no_id)
    return counter_rows.select(
        "review_date", counter.id_column, col(counter.name).alias("review_count")
    )


def compute_all_counters(reviews: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute all four counters in long format, identified by ``counter``; the unused id column is null."""
    names = [counter.name for counter in COUNTERS]
    counts = aggregate_counters(reviews, COUNTERS, per)
    unpivoted = counts.unpivot(
        [*per, "review_date", *ID_COLUMNS], names, "counter", "review_count"
    )
    return unpivoted.filter(col("review_count") > 0).select(
        *COUNTER_KEY, "review_count", *per
    )


def aggregate_customer_days(reviews: DataFrame) -> DataFrame:
    """Compute the total review count and each customer counter per day and known customer."""
    counts = [
        count_if(counter.counts()).alias(counter.name) for counter in CUSTOMER_COUNTERS
    ]
    return (
        filter_known_customers(reviews)
        .groupBy("review_date", "customer_id")
        .agg(count("*").alias("reviews"), *counts)
    )
