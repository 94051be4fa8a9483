"""Cluster customers by their shares of low ratings, high ratings and verified purchases.

The three shares lie in the unit cube, so Spark can aggregate any number of customers into a small grid
of weighted cells in one pass. k-means then runs on that summary on the driver, where the restarts needed
to avoid poor local optima are cheap, and Spark assigns each customer to the nearest centroid.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from reviewmill.functions.values import is_high, is_low
from reviewmill.scale.scratch import materialize

NUM_SEGMENTS = 5
SHARE_COLUMNS = ("low_share", "high_share", "verified_share")
# Grid steps per dimension; the summary has at most 21**3 = 9,261 cells.
GRID_STEPS = 20
RESTARTS = 12
ITERATIONS = 20


def segment_reviewers(
    reviews_by_customer: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Per customer, the three shares and a ``segment``, numbered from 0 by rising low share."""
    indicators = is_low(), is_high(), col("verified_purchase")
    shares = (
        avg(indicator.cast("int")).alias(name)
        for name, indicator in zip(SHARE_COLUMNS, indicators)
    )
    customers = materialize(reviews_by_customer.groupBy("customer_id").agg(*shares))

    cells = customers.groupBy(
        [F.round(col(name) * GRID_STEPS) for name in SHARE_COLUMNS]
    )
    mean = array([avg(name) for name in SHARE_COLUMNS]).alias("mean")
    summary = sorted(cells.agg(count("*").alias("weight"), mean).collect())
    if not summary:
        return customers.withColumn("segment", lit(0))
    centroids = _fit_k_means(
        np.array([cell.mean for cell in summary]),
        np.array([cell.weight for cell in summary]),
        num_segments,
    )

    distances = array([_squared_distance(centroid) for centroid in centroids])
    return customers.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int") - 1
    )


def _squared_distance(centroid: list[float]) -> Column:
    return reduce(
        add, ((col(name) - share) ** 2 for name, share in zip(SHARE_COLUMNS, centroid))
    )


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on weighted points with random restarts and return the best run's sorted centroids."""
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(RESTARTS):
        centroids = rng.choice(
            points,
            min(num_clusters, len(points)),
            replace=False,
            p=weights / weights.sum(),
        )
        for _ in range(ITERATIONS):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            weights_by_cluster = (
                weights * (labels == label) for label in np.unique(labels)
            )
            centroids = np.array(
                [np.average(points, axis=0, weights=w) for w in weights_by_cluster]
            )
        runs.append((weights @ distances.min(axis=1), sorted(centroids.tolist())))
    return min(runs)[1]
