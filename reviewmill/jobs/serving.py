"""Point lookups and top-N queries against the serving tables.

Each query reads only the partitions and row groups for its key or dates. If nothing matches, it returns an empty
result rather than raising. Ordered results include ``row_no`` or ``place`` and are truncated only by ``limit``.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from reviewmill.functions.dates import date_literal
from reviewmill.operators.counters import Counter
from reviewmill.operators.keyed import CUSTOMER_REVIEW_ORDER, PRODUCT_REVIEW_ORDER
from reviewmill.operators.rankings import DEFAULT_LIMIT, rank_top_per_day
from reviewmill.scale.numbering import number_rows, top_per_group
from reviewmill.storage.warehouse import Warehouse


def product_reviews(
    warehouse: Warehouse, product_id: str, star_rating: int | None = None
) -> DataFrame:
    """Return a product's reviews by ascending rating and descending review ID, optionally filtered by rating."""
    reviews_df = warehouse.reviews_by_product.find(product_id).drop("load_seq")
    if star_rating is not None:
        reviews_df = reviews_df.filter(col("star_rating") == star_rating)
    return number_rows(reviews_df, ["product_id"], PRODUCT_REVIEW_ORDER)


def customer_reviews(warehouse: Warehouse, customer_id: int) -> DataFrame:
    """Return a customer's reviews, newest first."""
    reviews_df = warehouse.reviews_by_customer.find(customer_id).drop("load_seq")
    return number_rows(reviews_df, ["customer_id"], CUSTOMER_REVIEW_ORDER)


def product_stats(warehouse: Warehouse, product_id: str) -> DataFrame:
    """Return the count and average rating of a product's verified reviews."""
    return warehouse.product_reviews.find(product_id)


def customer_total(warehouse: Warehouse, customer_id: int) -> DataFrame:
    """Return a customer's verified review count."""
    return warehouse.customer_reviews.find(customer_id)


def product_trend(warehouse: Warehouse, product_id: str) -> DataFrame:
    """Return a product's monthly review counts in chronological order, with undated reviews first."""
    months_df = warehouse.monthly_product_trends.find(product_id)
    month_window = Window.partitionBy("product_id").orderBy("year", "month")
    return months_df.withColumn(
        "row_no", row_number().over(month_window).cast("bigint")
    )


def get_top_n_for_day(
    warehouse: Warehouse,
    counter: Counter,
    day: datetime.date,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a counter's top N entries for one day. A limit below 1 raises ``ValueError``."""
    ranked_df = rank_top_per_day(warehouse.counters[counter].find(day), counter, limit)
    return ranked_df.select("review_date", counter.id_column, "review_count", "place")


def get_top_n_for_period(
    warehouse: Warehouse,
    counter: Counter,
    date_from: datetime.date = datetime.date.min,
    date_to: datetime.date = datetime.date.max,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a counter's top N entries by total count over an inclusive date range."""
    counts_df = warehouse.counters[counter].between(date_from, date_to)
    period_cols = date_literal(date_from).alias("date_from"), date_literal(
        date_to
    ).alias("date_to")
    totals_df = counts_df.groupBy(*period_cols, counter.id_column).agg(
        F.sum("review_count").alias("review_count")
    )
    return top_per_group(totals_df, ["date_from", "date_to"], counter.order, limit)
