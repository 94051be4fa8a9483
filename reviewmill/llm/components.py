"""Connected components of a graph with bigint node IDs."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from reviewmill.scale.fixpoint import iterate_until_converged
from reviewmill.scale.joins import auto_salted_join

# Number of Arrow batches a task contracts at a time (one million edges at the default batch size).
BATCHES_PER_FOREST = 100


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``. Tasks contract their local edges into
    stars, and a join repoints every edge to its grandparent, which halves long chains. Edges are never
    grouped by parent, so no single task has to process an entire large component.
    """
    # An iteration only lowers endpoint IDs or merges edges, so the edge count and endpoint sum detect any change.
    convergence_metric = struct(
        count("*"), F.sum(col("node").cast("decimal(21)") + col("parent"))
    )
    stars_df = iterate_until_converged(
        _contract_edges(edges_df),
        lambda df: _contract_edges(_compress_paths(df)),
        convergence_metric,
    )
    return stars_df.withColumnRenamed("parent", "root")


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    grandparents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = auto_salted_join(
        edges_df, grandparents_df, ["parent"], ["node"], "left"
    )
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    partitioned_df = (
        edges_df.select("node", "parent")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return partitioned_df.mapInArrow(_contract_partition, "node bigint, parent bigint")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Carry the last node's edge over to the next batch group, which may contain more edges for that node.
    carryover = np.zeros((2, 0), np.int64)
    for batch_group in batched(batches, BATCHES_PER_FOREST):
        edges = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        star_edges = _union_find(np.hstack([carryover, edges]))
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
    yield pa.record_batch(list(carryover), ["node", "parent"])


def _union_find(edges: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link roots to smaller roots, then compress paths."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
