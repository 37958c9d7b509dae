"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations is logarithmic in path length, and the edge count never grows. Each node's neighbours
are aggregated with `min` instead of being collected, so high-degree nodes do not produce oversized tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.merge import union_by_name
from stallbook.operators.skew import skew_join
from stallbook.session import materialize_as_parquet


def component_roots(raw_edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for every non-root node, where the root is the smallest node in its component.

    Args:
        raw_edges: undirected edges as two node columns. Duplicates are allowed.
    """
    node_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("neighbour")
    )
    edges = materialize_as_parquet(
        edges.filter(F.col("node") != F.col("neighbour")).distinct()
    )

    # Most nodes are leaves of a smaller node. Exclude them from the iterations and assign that node's root afterwards.
    leaves = materialize_as_parquet(
        _degrees(edges).filter(F.col("degree") == 1).drop("degree").dropna()
    )
    core_edges = materialize_as_parquet(
        skew_join(edges, leaves.select("node"), ["node"], "left_anti")
    )
    while not _has_converged(core_edges):
        core_edges = materialize_as_parquet(
            _small_star(materialize_as_parquet(_large_star(core_edges)))
        )

    roots = core_edges.withColumnRenamed("neighbour", "root")
    leaf_roots = skew_join(
        leaves, roots.withColumnRenamed("node", "neighbour"), ["neighbour"], "left"
    )
    return roots.unionByName(
        leaf_roots.select("node", F.coalesce("root", "neighbour").alias("root"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined_df = skew_join(edges, min_neighbours, ["neighbour"], "left")
    return joined_df.select(
        "node", F.coalesce("smallest", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join(edges, _smallest_neighbours(edges), ["node"])
    source = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return joined_df.select(
        source.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Return each source node's smallest neighbour. Edges always point from the larger node to the smaller one."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _degrees(edges: DataFrame) -> DataFrame:
    """Return each node's `degree` and smallest `neighbour` (null if no neighbour is smaller than the node)."""
    endpoints = union_by_name([edges, edges.select(F.col("neighbour").alias("node"))])
    return endpoints.groupBy("node").agg(
        F.min("neighbour").alias("neighbour"), F.count("*").alias("degree")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node has just one outgoing edge or only incoming edges."""
    return (
        _degrees(edges)
        .filter(F.col("neighbour").isNotNull() & (F.col("degree") > 1))
        .isEmpty()
    )
