"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from shelflens.llm.tables import store
from shelflens.operators.joins import join_lookup


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for every connected non-root node. The root is the minimum node id in its component.

    ``edge_list`` has two BIGINT columns. The number of iterations grows with the logarithm of the component size.
    Neighbours are only aggregated or joined, never collected, so there is no limit on a node's degree.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = store(
        pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(edges, _min_neighbours(edges), "node", "left")
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), bool_or("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").count() == 0
