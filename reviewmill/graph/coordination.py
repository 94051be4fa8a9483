"""Detect customer pairs who repeatedly rate the same products on the same days, both low or both high.

An *event* is a combination of product, date and ``side`` (low or high). ``crowd`` is the number of customers
in an event, and ``visits`` is a customer's number of shared events on that side. A self-join on the event key
would be quadratic in the hottest product's rows, so candidate generation avoids enumerating the pairs of
large events without missing any result:

* Two customers who share three products still share two after each excludes their own hottest
  product. The hottest product overall therefore generates no candidates.
* If neither remaining event is larger than the more active customer's event count, that customer is
  joined directly with the other customers in those events.
* Otherwise, both customers emit composite keys that combine the large event with each of their
  smaller events, and a self-join on those keys finds the pair.

Either way, the cost per rating is the minimum of ``crowd`` and ``visits``, and every candidate pair shares
at least two products. Candidates are then verified against all events, including those of the hottest products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from reviewmill.functions.values import is_high, is_low
from reviewmill.operators.keyed import filter_known_customers
from reviewmill.scale.joins import HotKeys
from reviewmill.scale.scratch import ScratchDir, materialize

MIN_SHARED_PRODUCTS = 3

_EVENT_KEYS = ["side", "product_id", "review_date"]
_RATER_KEYS = ["side", "customer_id"]
_PAIR_KEYS = ["side", "customer_id", "visits", "busier_id"]


def find_coordinated_raters(reviews: DataFrame) -> DataFrame:
    """Return the shared product count and first and last date per pair and side sharing at least three products."""
    side = when(is_low(), "low").when(is_high(), "high").alias("side")
    non_neutral = filter_known_customers(reviews).filter(is_low() | is_high())
    with ScratchDir(reviews.sparkSession) as scratch:
        ratings = scratch.keep(
            non_neutral.select(
                side, "product_id", "review_date", "customer_id"
            ).distinct()
        )
        events = scratch.keep(_find_shared_events(ratings))
        hot_events = HotKeys(events, _EVENT_KEYS, col("crowd"))
        rater_events = scratch.keep(
            hot_events.join(ratings, events, spread=["customer_id"])
        )

        raters = scratch.keep(_find_candidate_raters(rater_events))
        hot_raters = HotKeys(raters, _RATER_KEYS, col("visits"))
        rater_events = materialize(
            hot_raters.join(rater_events, raters, spread=_EVENT_KEYS)
        )

        pruned_events = rater_events.filter(col("product_id") != col("busiest_product"))
        small_event_pairs = _find_pairs_in_small_events(pruned_events, hot_events)
        large_event_pairs = _find_pairs_in_large_events(
            pruned_events, hot_raters, scratch
        )
        candidates = materialize(
            small_event_pairs.unionByName(large_event_pairs).distinct()
        )
    return _verify_candidate_pairs(candidates, rater_events)


def _find_shared_events(ratings: DataFrame) -> DataFrame:
    """Return events with at least two customers, with a ``weight`` that ranks products by their largest event."""
    event_sizes = (
        ratings.groupBy(_EVENT_KEYS)
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    return event_sizes.withColumn(
        "weight", F.max("crowd").over(Window.partitionBy("side", "product_id"))
    )


def _find_candidate_raters(rater_events: DataFrame) -> DataFrame:
    """Return customers with shared events on at least ``MIN_SHARED_PRODUCTS`` products."""
    raters = rater_events.groupBy(_RATER_KEYS).agg(
        count("*").alias("visits"),
        count_distinct("product_id").alias("products"),
        F.max(struct("weight", "product_id"))["product_id"].alias("busiest_product"),
    )
    return raters.filter(col("products") >= MIN_SHARED_PRODUCTS).drop("products")


def _find_pairs_in_small_events(
    rater_events: DataFrame, hot_events: HotKeys
) -> DataFrame:
    probes = _alias_as_busier_rater(
        rater_events.filter(col("crowd") <= col("visits")), _EVENT_KEYS
    )
    pairs = _filter_canonical_pairs(
        hot_events.join(rater_events, probes, spread=["customer_id"])
    )
    product_counts = pairs.groupBy(_PAIR_KEYS).agg(
        count_distinct("product_id").alias("products")
    )
    return product_counts.filter(col("products") > 1).drop("products")


def _find_pairs_in_large_events(
    rater_events: DataFrame, hot_raters: HotKeys, scratch: ScratchDir
) -> DataFrame:
    event = struct("crowd", "product_id", "review_date")
    large_events = rater_events.filter(col("crowd") > col("visits")).select(
        *_RATER_KEYS, event.alias("large")
    )
    is_smaller = (event < col("large")) & (col("product_id") != col("large.product_id"))
    joined = hot_raters.join(rater_events, large_events, spread=_EVENT_KEYS).filter(
        is_smaller
    )
    large_key = col("large.product_id").alias("large_product"), col(
        "large.review_date"
    ).alias("large_date")
    event_pairs = scratch.keep(
        joined.select(*_EVENT_KEYS, *large_key, "customer_id", "visits")
    )

    join_keys = [*_EVENT_KEYS, "large_product", "large_date"]
    hot_keys = HotKeys(
        event_pairs.groupBy(join_keys).count(), join_keys, F.pow("count", 2)
    )
    return _filter_canonical_pairs(
        hot_keys.join(
            event_pairs,
            _alias_as_busier_rater(event_pairs, join_keys),
            spread=["customer_id"],
        )
    ).select(_PAIR_KEYS)


def _verify_candidate_pairs(
    candidates: DataFrame, rater_events: DataFrame
) -> DataFrame:
    """Verify each pair by semi-joining the less active customer's events with those of the more active one."""
    ratings = rater_events.select(*_EVENT_KEYS, "customer_id")
    lookup_counts = candidates.groupBy(_RATER_KEYS).agg(
        F.sum("visits").alias("lookups")
    )
    probes = HotKeys(lookup_counts, _RATER_KEYS, col("lookups")).join(
        candidates, ratings, spread=["busier_id"]
    )
    matches = probes.join(
        ratings.withColumnRenamed("customer_id", "busier_id"),
        [*_EVENT_KEYS, "busier_id"],
        "left_semi",
    )
    id_cols = "customer_id", "busier_id"
    pairs = matches.groupBy(
        least(*id_cols).alias("customer_a"),
        greatest(*id_cols).alias("customer_b"),
        "side",
    ).agg(
        count_distinct("product_id").alias("shared_products"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    return pairs.filter(col("shared_products") >= MIN_SHARED_PRODUCTS)


def _alias_as_busier_rater(df: DataFrame, join_keys: list[str]) -> DataFrame:
    return df.select(
        *join_keys,
        col("customer_id").alias("busier_id"),
        col("visits").alias("busier_visits")
    )


def _filter_canonical_pairs(pairs: DataFrame) -> DataFrame:
    """Keep one ordering of each pair, with the more active customer as ``busier_id``. Break ties by id."""
    return pairs.filter(
        struct("busier_visits", "busier_id") > struct("visits", "customer_id")
    )
