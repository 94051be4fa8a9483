"""Edge construction and message passing for the customer-product graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from reviewmill.operators.keyed import filter_known_customers
from reviewmill.scale.joins import HotKeys

CUSTOMER, PRODUCT = "customer_id", "product_id"
OTHER_SIDE = {CUSTOMER: PRODUCT, PRODUCT: CUSTOMER}


def build_edges(reviews: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct customer-product pairs from reviews by known customers that match ``condition``."""
    return (
        filter_known_customers(reviews)
        .filter(condition)
        .select(CUSTOMER, PRODUCT)
        .distinct()
    )


class RatingGraph:
    """Context manager that caches two copies of the edges, partitioned by customer and by product.

    Each iteration then shuffles one value per customer or product, never the edges. ``edges`` should be
    materialized so that a lost cached partition is cheap to recompute.
    """

    def __init__(self, edges: DataFrame):
        self._hot = {side: HotKeys.measure(edges, [side]) for side in OTHER_SIDE}
        self._links = {
            side: hot_keys.salt(edges, [OTHER_SIDE[side]])
            .repartition(*hot_keys.join_columns)
            .sortWithinPartitions(*hot_keys.join_columns)
            .persist()
            for side, hot_keys in self._hot.items()
        }

    def __enter__(self) -> RatingGraph:
        return self

    def __exit__(self, *exc_info) -> None:
        for edges in self._links.values():
            edges.unpersist()

    def gather(self, side: str, values: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Join the edges with the opposite side's ``values`` and aggregate by ``side``."""
        source_side = OTHER_SIDE[side]
        hot_keys = self._hot[source_side]
        messages = self._links[source_side].join(
            hot_keys.copy(values).hint("merge"), hot_keys.join_columns
        )
        return messages.groupBy(side).agg(*agg_exprs)
