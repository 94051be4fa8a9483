"""Deduplication by key.

Each key keeps its maximum row under a total order. The result is independent of partitioning,
duplicates and row order, so the same rule applies to a single export, incremental loads and streams.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reviewmill.scale.joins import prefilter, split_by_keys
from reviewmill.scale.scratch import materialize


@dataclass(frozen=True)
class DedupSpec:
    """A deduplication key and its precedence columns in priority order. The maximum is kept; nulls rank lowest."""

    key: tuple[str, ...]
    precedence: tuple[str, ...]

    @property
    def grouping(self) -> tuple[str, ...]:
        """The key reversed so that its highest-cardinality column comes first, which speeds up sorting."""
        return self.key[::-1]

    def across_loads(self) -> DedupSpec:
        """Return a spec that deduplicates across loads, preferring the highest ``load_seq``."""
        return replace(self, precedence=("load_seq", *self.precedence))

    def per_load(self) -> DedupSpec:
        """Return a spec that deduplicates within each load."""
        return replace(self, key=("load_seq", *self.key))

    def up_to(self, column: str) -> DedupSpec:
        """Return a spec without the precedence columns after ``column``, to avoid shuffling review text."""
        return replace(
            self, precedence=self.precedence[: self.precedence.index(column) + 1]
        )


BY_PRODUCT = DedupSpec(
    key=("product_id", "star_rating", "review_id"),
    precedence=("review_date", "customer_id", "review_body", "verified_purchase"),
)
BY_CUSTOMER = DedupSpec(
    key=("customer_id", "review_date", "review_id"),
    precedence=("product_id", "star_rating", "review_body", "verified_purchase"),
)
BY_REVIEW = DedupSpec(
    key=("review_id",),
    precedence=(
        "review_date",
        "product_id",
        "customer_id",
        "star_rating",
        "review_body",
        "verified_purchase",
    ),
)

# Sort orders for storing and serving the reviews of a product or a customer.
PRODUCT_REVIEW_ORDER = ("star_rating", "-review_id")
CUSTOMER_REVIEW_ORDER = ("-review_date", "-review_id")


def deduplicate(df: DataFrame, spec: DedupSpec, *aggregates: Column) -> DataFrame:
    """Return one row per key, optionally with aggregates over all rows for that key.

    Implemented as an aggregation, so heavily duplicated keys are reduced map-side before the shuffle.
    """
    max_row = F.max(struct(*spec.precedence)).alias("winner")
    deduplicated = df.groupBy(*spec.grouping).agg(max_row, *aggregates)
    return deduplicated.select(
        *spec.key, "winner.*", *deduplicated.columns[len(spec.key) + 1 :]
    )


def deduplicate_without_text(
    strict_df: DataFrame, spec: DedupSpec, *aggregates: Column
) -> DataFrame:
    """Return the same rows as ``deduplicate``, without ``review_body``.

    The text takes precedence only over the verified flag, so it is shuffled only for keys with conflicting flags.
    """
    narrow_spec = replace(
        spec,
        precedence=tuple(name for name in spec.precedence if name != "review_body"),
    )
    has_conflict = (F.min("verified_purchase") != F.max("verified_purchase")).alias(
        "disputed"
    )
    deduplicated = materialize(
        deduplicate(strict_df, narrow_spec, *aggregates, has_conflict)
    )
    conflicting_keys = deduplicated.filter("disputed").select(*spec.key)
    _, non_conflicting = split_by_keys(deduplicated.drop("disputed"), conflicting_keys)
    return non_conflicting.unionByName(
        deduplicate(prefilter(strict_df, conflicting_keys), spec, *aggregates).drop(
            "review_body"
        )
    )


def filter_known_customers(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null customer id, as required by tables keyed by customer."""
    return reviews.filter(col("customer_id").isNotNull())


def reviews_by_product(
    strict_df: DataFrame, up_to: str = "verified_purchase"
) -> DataFrame:
    """Deduplicate by product, star rating and review id, keeping columns through ``up_to``."""
    return deduplicate(strict_df, BY_PRODUCT.up_to(up_to))


def reviews_by_customer(
    strict_df: DataFrame, up_to: str = "verified_purchase"
) -> DataFrame:
    """Deduplicate by known customer, date and review id, keeping columns through ``up_to``."""
    return deduplicate(filter_known_customers(strict_df), BY_CUSTOMER.up_to(up_to))
