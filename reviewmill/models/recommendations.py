"""Recommend products that are currently popular among customers in the same taste cluster.

Taste clusters are the components of a mixture model over high ratings, fitted by expectation maximization.
Each cluster ranks all products with a high rating, and customers get the top ones they have not reviewed.
The cost is linear in the history size: no customer-customer or product-product pairs are generated.
"""

import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reviewmill.functions.values import is_high
from reviewmill.graph.links import CUSTOMER, PRODUCT, RatingGraph
from reviewmill.operators.rankings import DEFAULT_LIMIT
from reviewmill.scale.joins import salted_join
from reviewmill.scale.numbering import number_large_groups, top_per_group
from reviewmill.scale.scratch import ScratchDir, materialize

TASTE_COLUMNS = tuple(f"taste_{index}" for index in range(10))
ITERATIONS = 6
# Prior weight, in customers, that smooths a product's cluster distribution toward the global one.
SMOOTHING_PSEUDOCOUNT = 20
# Half-life of a high rating's contribution to demand.
HALF_LIFE_DAYS = 14
_RANKS_PER_CHUNK = 10_000


def recommend(
    history: DataFrame, today: datetime.date, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top ``limit`` unreviewed products, ranked by ``place``, for each customer who gave a high rating."""
    last_positive_date = F.max(when(is_high(), col("review_date"))).alias("backed_on")
    reviewed = materialize(history.groupBy(CUSTOMER, PRODUCT).agg(last_positive_date))
    positives = reviewed.filter(col("backed_on").isNotNull())
    lifts, assignments = _fit_taste_clusters(positives.select(CUSTOMER, PRODUCT))

    age_days = F.abs(datediff(lit(today), "backed_on"))
    demand = positives.groupBy(PRODUCT).agg(
        F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("demand")
    )
    features = lifts.join(demand, PRODUCT).unpivot(
        [PRODUCT, "demand"], list(TASTE_COLUMNS), "taste", "lift"
    )
    scores = features.select(
        "taste", PRODUCT, (col("demand") * col("lift")).cast("float").alias("score")
    )
    rankings = number_large_groups(scores, ["taste"], ["-score", PRODUCT], "rank").drop(
        "score"
    )
    return get_top_unreviewed(assignments, rankings, reviewed, limit)


def get_top_unreviewed(
    assignments: DataFrame, rankings: DataFrame, reviewed: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's top ``limit`` unreviewed products from their cluster's ranking.

    For a customer who reviewed n products, only the top n + ``limit`` ranks are needed. These ranks are
    generated in chunks across tasks to avoid skew from customers who reviewed nearly everything.
    """
    depths = (
        reviewed.groupBy(CUSTOMER)
        .agg((count("*") + limit).alias("depth"))
        .join(assignments, CUSTOMER)
    )
    chunks = depths.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_RANKS_PER_CHUNK)))
    )
    ranks = sequence("start", least("depth", col("start") + _RANKS_PER_CHUNK - 1))
    customer_ranks = materialize(chunks.repartition(CUSTOMER, "start")).select(
        CUSTOMER, "taste", explode(ranks).alias("rank")
    )
    candidates = salted_join(
        customer_ranks, rankings, ["taste", "rank"], spread=[CUSTOMER]
    )
    unreviewed = candidates.join(reviewed, [CUSTOMER, PRODUCT], "left_anti")
    return top_per_group(unreviewed, [CUSTOMER], ["rank"], limit).select(
        CUSTOMER, "place", PRODUCT
    )


def _fit_taste_clusters(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the mixture model and return each product's high-rating lift per cluster and each customer's cluster."""
    initial_cluster = pmod(xxhash64(PRODUCT), lit(len(TASTE_COLUMNS)))
    shares = [
        avg((initial_cluster == index).cast("int")).alias(cluster)
        for index, cluster in enumerate(TASTE_COLUMNS)
    ]
    memberships = edges.groupBy(CUSTOMER).agg(*shares)

    sums = [F.sum(cluster).alias(cluster) for cluster in TASTE_COLUMNS]
    logarithms = {cluster: log(cluster) for cluster in TASTE_COLUMNS}
    total = reduce(add, map(col, TASTE_COLUMNS))
    exponentials = {
        cluster: exp(col(cluster) - col("best")) for cluster in TASTE_COLUMNS
    }
    normalized = {cluster: col(cluster) / total for cluster in TASTE_COLUMNS}

    scratch = ScratchDir(edges.sparkSession)
    with RatingGraph(edges) as graph:
        for _ in range(ITERATIONS):
            product_totals = scratch.advance(
                graph.gather(PRODUCT, memberships, count("*").alias("backers"), *sums)
            )
            lifts = product_totals.select(
                PRODUCT, *_lift_columns(product_totals.agg(*sums).first())
            )
            log_likelihoods = graph.gather(
                CUSTOMER, lifts.withColumns(logarithms), *sums
            )
            log_likelihoods = log_likelihoods.withColumn(
                "best", greatest(*TASTE_COLUMNS)
            )
            memberships = (
                log_likelihoods.withColumns(exponentials)
                .withColumns(normalized)
                .drop("best")
            )
        best_cluster = coalesce(
            *(when(col(cluster) == col("best"), cluster) for cluster in TASTE_COLUMNS)
        )
        return lifts, materialize(
            log_likelihoods.select(CUSTOMER, best_cluster.alias("taste"))
        )


def _lift_columns(totals: Row) -> list[Column]:
    cluster_sizes = {cluster: (totals[cluster] or 0) + 1 for cluster in TASTE_COLUMNS}
    total_size = sum(cluster_sizes.values())
    return [
        expr(
            f"({cluster} * {total_size / size}D + {SMOOTHING_PSEUDOCOUNT}) / (backers + {SMOOTHING_PSEUDOCOUNT}) AS {cluster}"
        )
        for cluster, size in cluster_sizes.items()
    ]
