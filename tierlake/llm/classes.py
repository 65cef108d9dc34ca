"""Document clustering by connected components, first within each task and then globally."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tierlake.llm.corpus import stored
from tierlake.operators.joins import join_dimension


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def merge_duplicate_clusters(edges: DataFrame) -> DataFrame:
    """Resolve edges from a ``doc_id`` to a smaller ``leader`` to each cluster's minimum id.

    Each iteration repoints a document from its parent (its smallest leader) to its grandparent and
    moves its other edges to the parents of both endpoints (Liu and Tarjan, 2019). Few iterations
    are needed: the edge count never grows, path lengths halve, and the tasks already emit most
    clusters as star graphs.
    """
    while True:
        parents = stored(edges.groupBy("doc_id").agg(F.min("leader").alias("lowest")))
        with_src_parent = join_dimension(edges, parents, ["doc_id"], "inner")
        with_parents = join_dimension(
            with_src_parent, parents.toDF("leader", "onward"), ["leader"]
        )
        is_parent_edge = col("leader") == col("lowest")
        src = when(is_parent_edge, col("doc_id")).otherwise(col("lowest"))
        dst = coalesce("onward", "leader")
        updated_edges = stored(
            with_parents.filter(src != dst)
            .groupBy(
                greatest(src, dst).alias("doc_id"), least(src, dst).alias("leader")
            )
            .agg(bool_or(~is_parent_edge | col("onward").isNotNull()).alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
