"""Customer-product graph queries: connected components, k-core, product rank and coordinated raters."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.functions.values import is_high, is_low
from reviewmill.graph import coordination, groups, propagation
from reviewmill.graph.links import build_edges
from reviewmill.plans import inputs


def hater_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of low raters and the products they rated low."""
    return groups.find_connected_components(
        build_edges(inputs.strict(spark, data_dir), is_low())
    )


def hater_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the low-rating graph to detect organized down-rating."""
    return groups.find_k_core(build_edges(inputs.strict(spark, data_dir), is_low()))


def backer_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank-style product scores; customers who rate many products highly contribute less to each."""
    return propagation.compute_product_rank(
        build_edges(inputs.strict(spark, data_dir), is_high())
    )


def coordinated_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who repeatedly give similar ratings to the same products on the same days."""
    return coordination.find_coordinated_raters(inputs.strict(spark, data_dir))
