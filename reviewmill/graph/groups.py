"""Connected components and k-core of the customer-product graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from reviewmill.graph.links import CUSTOMER, OTHER_SIDE, PRODUCT
from reviewmill.scale.fixpoint import iterate_until_converged
from reviewmill.scale.joins import HotKeys, prefilter, with_group_aggregates
from reviewmill.scale.scratch import materialize

CORE_MIN_LINKS = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the id (smallest customer id) and size of each customer's component, connected by shared products.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of steps grows logarithmically with path length.
    """
    customer = col(CUSTOMER)
    anchor = col("anchor")
    # Link each product's customers to its smallest customer id to connect them without generating all pairs.
    min_customer = F.min(CUSTOMER).alias("anchor")
    anchored = materialize(
        with_group_aggregates(materialize(edges), [PRODUCT], [CUSTOMER], min_customer)
    )
    customer_edges = (
        anchored.filter(customer != anchor)
        .select(customer.alias("upper"), anchor.alias("lower"))
        .distinct()
    )
    # A step only lowers endpoint ids or merges edges, so the edge count and id sum detect any change.
    convergence_metric = struct(
        count("*"), F.sum(col("upper").cast("decimal(20)") + col("lower"))
    )
    star_edges = iterate_until_converged(
        customer_edges, _run_star_steps, convergence_metric
    )

    customers = anchored.groupBy(CUSTOMER).agg(
        count_if(customer == anchor).alias("anchored_products")
    )
    members = customers.join(star_edges, customer == col("upper"), "left").select(
        CUSTOMER, coalesce("lower", CUSTOMER).alias("group_id"), "anchored_products"
    )
    size_aggs = count("*").alias("group_customers"), F.sum("anchored_products").alias(
        "group_products"
    )
    members_with_sizes = with_group_aggregates(
        materialize(members), ["group_id"], [CUSTOMER], *size_aggs
    )
    return members_with_sizes.select(
        CUSTOMER, "group_id", "group_customers", "group_products"
    )


def find_k_core(edges: DataFrame, min_degree: int = CORE_MIN_LINKS) -> DataFrame:
    """Return the largest subgraph in which every customer and product has at least ``min_degree`` edges.

    The edges are materialized once. Each iteration removes low-degree nodes from a degree table and
    decrements their neighbours' degrees. Only the edges of the removed nodes need to be shuffled.
    """
    edges = materialize(edges)
    node_ids = {
        side: concat(lit(side[0]), col(side).cast("string")) for side in OTHER_SIDE
    }
    directions = (
        struct(node_ids[src].alias("node"), node_ids[dst].alias("neighbour"))
        for src, dst in OTHER_SIDE.items()
    )
    directed_edges = edges.select(inline(array(*directions)))
    degrees = materialize(directed_edges.groupBy("node").agg(count("*").alias("links")))
    hot_keys = HotKeys(degrees, ["node"], col("links"))

    def prune_low_degree_nodes(nodes: DataFrame) -> DataFrame:
        low_degree = nodes.filter(col("links") < min_degree).select("node")
        removed_edges = hot_keys.join(
            prefilter(directed_edges, low_degree),
            low_degree,
            spread=["neighbour"],
            how="left_semi",
        )
        decrements = removed_edges.groupBy(col("neighbour").alias("node")).agg(
            count("*").alias("lost")
        )
        remaining_nodes = nodes.filter(col("links") >= min_degree).join(
            decrements, "node", "left"
        )
        return remaining_nodes.select(
            "node", (col("links") - coalesce("lost", lit(0))).alias("links")
        )

    core_nodes = iterate_until_converged(degrees, prune_low_degree_nodes, count("*"))
    for side, degree_col in {
        CUSTOMER: "customer_links",
        PRODUCT: "product_links",
    }.items():
        core_degrees = core_nodes.withColumnRenamed("links", degree_col)
        edges = hot_keys.join(
            edges.withColumn("node", node_ids[side]),
            core_degrees,
            spread=[OTHER_SIDE[side]],
        )
    return edges.select(CUSTOMER, PRODUCT, "customer_links", "product_links")


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from an ``upper`` to a ``lower`` id."""
    hot_keys = HotKeys.measure(
        edges.select(explode(array("upper", "lower")).alias("node")), ["node"]
    )

    def with_min_neighbour(df: DataFrame, endpoint_col: str) -> DataFrame:
        min_neighbours = df.groupBy(col("upper").alias("node")).agg(
            F.min("lower").alias("least")
        )
        return hot_keys.join(
            df.withColumn("node", col(endpoint_col)),
            min_neighbours,
            spread=["upper", "lower"],
            how="left",
        )

    large_star = with_min_neighbour(edges, "lower").select(
        "upper", coalesce("least", "lower").alias("lower")
    )
    new_upper = when(col("lower") == col("least"), col("upper")).otherwise(col("lower"))
    small_star = with_min_neighbour(large_star, "upper").select(
        new_upper.alias("upper"), col("least").alias("lower")
    )
    return small_star.distinct()
