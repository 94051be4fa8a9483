"""Iterative score propagation between customers and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reviewmill.graph.links import CUSTOMER, PRODUCT, RatingGraph
from reviewmill.scale.scratch import ScratchDir, materialize

DAMPING = 0.85
RANK_ITERATIONS = 10
# Truncate the lineage after this many iterations to limit recomputation when an executor is lost.
CHECKPOINT_INTERVAL = 2


def run_alternating_updates(
    edges: DataFrame, customers: DataFrame, update_expr: Column, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``value`` of every product and every customer after the given number of iterations.

    ``customers`` holds the initial values. Each iteration updates products and then customers with
    ``update_expr``, an aggregate over a node's edges in which ``value`` is the neighbour's value.
    """
    value_agg = update_expr.alias("value")
    scratch = ScratchDir(edges.sparkSession)
    with RatingGraph(edges) as graph:
        for remaining in reversed(range(iterations)):
            products = graph.gather(PRODUCT, customers, value_agg)
            if remaining % CHECKPOINT_INTERVAL == 0:
                products = scratch.advance(products)
            customers = graph.gather(CUSTOMER, products, value_agg)
    return products, customers


def compute_product_rank(
    edges: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute a PageRank-like ``score`` per product, splitting each customer's weight across their edges."""
    edges = materialize(edges)
    # The propagated value is the node's score already divided by its degree.
    contribution = (1 - DAMPING + DAMPING * F.sum("value")) / count("*")
    initial_values = edges.groupBy(CUSTOMER).agg((1 / count("*")).alias("value"))
    products, _ = run_alternating_updates(
        edges, initial_values, contribution, iterations
    )
    product_degrees = edges.groupBy(PRODUCT).agg(count("*").alias("backers"))
    score = (col("value") * col("backers")).alias("score")
    return product_degrees.join(products, PRODUCT).select(PRODUCT, "backers", score)
