"""Batch validation and response generation for a service request log.

A request's *lookup key* is its route and an ``asked`` string: a product id, a product id and star
rating separated by a slash, a customer id or a date. Each distinct lookup is evaluated once.
"""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnull,
    lag,
    least,
    lit,
    make_dt_interval,
    unix_date,
    when,
    window,
)

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.functions.dates import parse_iso_date
from reviewmill.functions.values import null_if_empty, parse_parameter_int
from reviewmill.operators.counters import COUNTERS, Counter
from reviewmill.operators.rankings import DEFAULT_LIMIT
from reviewmill.scale.joins import HotKeys, broadcast_calendar, salted_join
from reviewmill.scale.numbering import (
    split_by_row_limit,
    number_large_groups,
    number_small_groups,
    top_per_group,
)
from reviewmill.scale.scratch import materialize

REVIEW_ROUTES = ("product", "product_star", "customer")
RANKING_ROUTES = tuple(counter.route for counter in COUNTERS)
LOOKUP_KEY = ["route", "asked"]
# How long the service caches a response.
CACHE_TTL_SECONDS = 300


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each logged request into a lookup key, validating only the parameters its route needs.

    ``served`` indicates whether the route reads a table, ``asked`` is null unless all its parameters
    are valid, and ``row_limit`` is set for rankings only.
    """
    route = col("route")
    product_id = null_if_empty(col("product_id"))
    limit = when(isnull("row_limit"), DEFAULT_LIMIT).otherwise(
        parse_parameter_int(col("row_limit"))
    )
    is_ranking = route.isin(*RANKING_ROUTES)
    lookup_value = (
        when(route == "product", product_id)
        .when(
            route == "product_star",
            _product_star_key(product_id, parse_parameter_int(col("star_rating"))),
        )
        .when(
            route == "customer", parse_parameter_int(col("customer_id")).cast("string")
        )
        .when(
            is_ranking & (limit >= 1), parse_iso_date(col("review_date")).cast("string")
        )
    )
    return requests.select(
        "request_id",
        "requested_at",
        "route",
        coalesce(route.isin(*REVIEW_ROUTES, *RANKING_ROUTES), lit(False)).alias(
            "served"
        ),
        lookup_value.alias("asked"),
        when(is_ranking, limit).alias("row_limit"),
        coalesce(col("no_cache").rlike(r"\A(?i:1|true)\z"), lit(False)).alias(
            "uncached"
        ),
    )


def compute_response_sizes(
    by_product: DataFrame, by_customer: DataFrame, counters: DataFrame
) -> DataFrame:
    """Return the ``stored_rows`` count for each lookup key with matching rows."""
    daily_sizes = counters.groupBy("counter", "review_date").agg(
        count("*").alias("stored_rows")
    )
    ranking_sizes = daily_sizes.select(
        _counter_route(),
        col("review_date").cast("string").alias("asked"),
        "stored_rows",
    )
    return _compute_review_response_sizes(by_product, by_customer).unionByName(
        ranking_sizes
    )


def reply_rows() -> Column:
    """Return the response row count for a parsed request joined with ``compute_response_sizes``; null if invalid."""
    return when(
        col("asked").isNotNull(), least(coalesce("stored_rows", lit(0)), "row_limit")
    )


def classify_request_outcomes(
    requests: DataFrame, response_sizes: DataFrame
) -> DataFrame:
    """Return each request's ``status`` (other, invalid, empty or ok) and response row count."""
    parsed = parse_requests(requests).select(
        "request_id", "served", "row_limit", *LOOKUP_KEY
    )
    with_sizes = HotKeys.measure(parsed, LOOKUP_KEY).join(
        parsed.distinct(), response_sizes, spread=["request_id"], how="left"
    )
    status = (
        when(~col("served"), "other")
        .when(isnull("asked"), "invalid")
        .when(isnull("stored_rows"), "empty")
        .otherwise("ok")
    )
    return with_sizes.select(
        "request_id", "route", status.alias("status"), reply_rows().alias("reply_rows")
    )


def build_review_responses(
    requests: DataFrame, by_product: DataFrame, by_customer: DataFrame
) -> DataFrame:
    """Build the full response to each valid review lookup in the log, with rows numbered in serving order.

    Typical responses are joined and numbered after one shuffle. The few hot keys use a broadcast
    join with their lookups and are numbered in parallel ranges.
    """
    lookups = materialize(
        _count_requests_by_lookup(requests, REVIEW_ROUTES).drop("row_limit")
    )
    # One leading sort key covers both orderings: star rating ascending or date descending.
    product_reviews = by_product.select(
        *REVIEW_COLUMNS, col("star_rating").alias("lead")
    )
    customer_reviews = by_customer.select(
        *REVIEW_COLUMNS, (-unix_date("review_date")).alias("lead")
    )
    keyed_reviews = _with_product_lookup_keys(product_reviews).unionByName(
        _with_customer_lookup_key(customer_reviews)
    )
    order = ["lead", "-review_id"]

    hot_keys = HotKeys(
        _compute_review_response_sizes(by_product, by_customer),
        LOOKUP_KEY,
        col("stored_rows"),
    )
    responses = number_small_groups(
        hot_keys.other_rows(keyed_reviews).join(lookups, LOOKUP_KEY),
        LOOKUP_KEY,
        order,
        "row_no",
    )
    if hot_keys:
        large_responses = keyed_reviews.join(
            broadcast(hot_keys.hot_rows(lookups)), LOOKUP_KEY
        )
        responses = responses.unionByName(
            number_large_groups(large_responses, LOOKUP_KEY, order, "row_no")
        )
    return responses.select(*LOOKUP_KEY, "row_no", "request_count", *REVIEW_COLUMNS)


def collect_requested_days(requests: DataFrame) -> dict[Counter, list[datetime.date]]:
    """Collect the distinct dates of valid ranking requests per counter. The date range bounds the result size."""
    requested_days = (
        _count_ranking_requests(requests)
        .select("route", "review_date")
        .distinct()
        .collect()
    )
    return {
        counter: [day for route, day in requested_days if route == counter.route]
        for counter in COUNTERS
    }


def build_ranking_responses(requests: DataFrame, counters: DataFrame) -> DataFrame:
    """Build responses to valid ranking requests; ``counters`` only needs the days from ``collect_requested_days``.

    Each requested day is ranked once for all its limits. Only days with a very large limit are fully sorted.
    """
    lookups = materialize(_count_ranking_requests(requests))
    day_key = ["route", "review_date"]
    max_limits = lookups.groupBy(day_key).agg(F.max("row_limit").alias("row_limit"))
    counts = counters.withColumn("route", _counter_route())

    def rank_days(days: DataFrame, limit: int) -> DataFrame:
        order = ["-review_count", "product_id", "customer_id"]
        ranked = top_per_group(
            counts.join(broadcast_calendar(days), day_key), day_key, order, limit
        )
        return ranked.filter(col("place") <= col("row_limit")).drop("row_limit")

    top_n = materialize(
        reduce(
            DataFrame.unionByName,
            (rank_days(*split) for split in split_by_row_limit(max_limits)),
        )
    )
    responses = salted_join(top_n, lookups, day_key, spread=["place"]).filter(
        col("place") <= col("row_limit")
    )
    return responses.select(
        *day_key,
        "row_limit",
        "place",
        "request_count",
        "product_id",
        "customer_id",
        "review_count",
    )


def repeated_requests(
    requests: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Count valid requests per route that repeat a request made less than ``ttl_seconds`` earlier.

    A cache with this TTL can serve only these requests, so the count is an upper bound on cache hits.
    Requests that bypass the cache count as neither repeats nor originals. Identical requests are first
    aggregated into tumbling windows of one TTL, in which all but the earliest are repeats.
    """
    valid_requests = (
        parse_requests(requests).filter(col("asked").isNotNull()).distinct()
    )
    cached_at = when(~col("uncached"), col("requested_at"))
    window_stats = valid_requests.groupBy(
        *LOOKUP_KEY, "row_limit", window("requested_at", f"{ttl_seconds} seconds")
    ).agg(
        count("*").alias("requests"),
        count(cached_at).alias("cached"),
        F.min(cached_at).alias("earliest"),
        F.max(cached_at).alias("latest"),
    )
    lookup_window = Window.partitionBy(*LOOKUP_KEY, "row_limit").orderBy("earliest")
    expiry = lag("latest").over(lookup_window) + make_dt_interval(secs=lit(ttl_seconds))
    is_miss = (col("cached") > 0) & coalesce(col("earliest") >= expiry, lit(True))
    route_stats = (
        window_stats.withColumn("is_miss", is_miss)
        .groupBy("route")
        .agg(
            F.sum("requests").alias("valid_requests"),
            F.sum(col("requests") - col("cached")).alias("uncached_requests"),
            (F.sum("cached") - count_if("is_miss")).alias("repeated_requests"),
        )
    )
    return route_stats.withColumn(
        "repeated_share", col("repeated_requests") / col("valid_requests")
    )


def _count_requests_by_lookup(
    requests: DataFrame, routes: tuple[str, ...]
) -> DataFrame:
    valid_requests = parse_requests(requests).filter(
        col("route").isin(*routes) & col("asked").isNotNull()
    )
    return valid_requests.groupBy(*LOOKUP_KEY, "row_limit").agg(
        count_distinct("request_id").alias("request_count")
    )


def _count_ranking_requests(requests: DataFrame) -> DataFrame:
    return _count_requests_by_lookup(requests, RANKING_ROUTES).withColumn(
        "review_date", col("asked").try_cast("date")
    )


def _compute_review_response_sizes(
    by_product: DataFrame, by_customer: DataFrame
) -> DataFrame:
    rating_counts = by_product.groupBy("product_id", "star_rating").agg(
        count("*").alias("stored_rows")
    )
    product_sizes = (
        _with_product_lookup_keys(rating_counts)
        .groupBy(LOOKUP_KEY)
        .agg(F.sum("stored_rows").alias("stored_rows"))
    )
    customer_sizes = _with_customer_lookup_key(
        by_customer.groupBy("customer_id").agg(count("*").alias("stored_rows"))
    )
    return product_sizes.unionByName(customer_sizes.drop("customer_id"))


def _product_star_key(product_id: Column, star_rating: Column) -> Column:
    return concat(product_id, lit("/"), star_rating.cast("string"))


def _with_product_lookup_keys(df: DataFrame) -> DataFrame:
    """Explode each row into its two lookup keys: product, and product with star rating."""
    product_id = col("product_id")
    product_star = _product_star_key(product_id, col("star_rating"))
    lookup_keys = create_map(
        lit("product"), product_id, lit("product_star"), product_star
    )
    return df.select("*", explode(lookup_keys).alias(*LOOKUP_KEY))


def _with_customer_lookup_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"route": lit("customer"), "asked": col("customer_id").cast("string")}
    )


def _counter_route() -> Column:
    routes = (
        when(col("counter") == counter.name, counter.route) for counter in COUNTERS
    )
    return coalesce(*routes).alias("route")
