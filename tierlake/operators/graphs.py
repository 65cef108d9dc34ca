"""Algorithms on a directed graph, given as distinct ``src`` to ``dst`` edges without self-loops.

Every step is an aggregation or a skew-resistant join, so a hub's edges never land in a single task.
Iterations are checkpointed to the shared checkpoint directory, so they survive executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tierlake.functions.numeric import sum_or_zero
from tierlake.operators.joins import join_dimension
from tierlake.operators.skew import explode_salts, assign_salt
from tierlake.plans.lineage import checkpoint, materialize, materialize_with_count
from tierlake.session import shuffle_partitions

_PRUNE_INTERVAL = 6


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with its out-degree as ``degree``, which may be 0."""
    return (
        _edges_by_endpoint(edges)
        .groupBy("node")
        .agg(count_if("outgoing").alias("degree"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``out_degree``, ``in_degree`` and ``neighbours`` (either direction) per ``node``."""
    adjacency = (
        _edges_by_endpoint(edges)
        .groupBy("node", "other")
        .agg(bool_or("outgoing").alias("out"), bool_or(~col("outgoing")).alias("in"))
    )
    return adjacency.groupBy("node").agg(
        count_if("out").alias("out_degree"),
        count_if("in").alias("in_degree"),
        F.count("*").alias("neighbours"),
    )


def two_hop_pairs(edges: DataFrame, square_side: int = 512) -> DataFrame:
    """Return each ``src`` and ``dst`` two hops apart, with ``vias``, ``first_via`` and ``direct``.

    The paths through a node are the cross product of its incoming and outgoing edges. A hub's edges
    are salted into blocks of about ``square_side`` per side, which are joined in different tasks.
    """
    outgoing = col("outgoing")
    hubs = materialize(
        _edges_by_endpoint(edges)
        .groupBy(col("node").alias("via"))
        .agg(
            ceil(count_if(~outgoing) / square_side).alias("rows"),
            ceil(count_if(outgoing) / square_side).alias("columns"),
        )
        .filter(greatest("rows", "columns") > 1)
    )
    join_keys = ["via", "rows", "columns"]

    def salt_edges(
        hop_edges: DataFrame, endpoint: str, salt_col: str, replicate_col: str
    ) -> DataFrame:
        salted = join_dimension(hop_edges, hubs, ["via"]).fillna(1, ["rows", "columns"])
        salted = salted.filter(least("rows", "columns") > 0).select(
            "via",
            endpoint,
            assign_salt(salt_col, endpoint).alias(salt_col),
            explode_salts(replicate_col).alias(replicate_col),
        )
        # The join fans out, so fix the partition count to stop AQE coalescing small partitions.
        return salted.repartition(shuffle_partitions(edges.sparkSession), *join_keys)

    in_edges = salt_edges(
        edges.withColumnRenamed("dst", "via"), "src", "rows", "columns"
    )
    out_edges = salt_edges(
        edges.withColumnRenamed("src", "via"), "dst", "columns", "rows"
    )
    paths = in_edges.join(out_edges, join_keys).filter(col("src") != col("dst"))
    return (
        paths.select("src", "dst", "via")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.count("via").alias("vias"),
            F.min("via").alias("first_via"),
            bool_or(col("via").isNull()).alias("direct"),
        )
        .filter(col("vias") > 0)
    )


def shortest_hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its minimum number of ``hops``.

    Runs a breadth-first search until the frontier is empty. Edges into visited nodes are pruned
    periodically, so following a long chain does not rescan the whole graph.
    """
    frontier = materialize(sources.select("node", lit(0).alias("hops")))
    compacted_levels, recent_levels = [], [frontier]
    for hops in count(1):
        out_edges = join_dimension(
            edges, frontier.select(col("node").alias("src")), ["src"], "semi"
        )
        neighbours = out_edges.select(col("dst").alias("node"), lit(hops).alias("hops"))
        # A single aggregation both deduplicates neighbours and excludes already visited nodes.
        min_hops = (
            _union([neighbours, *recent_levels])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        frontier, frontier_size = materialize_with_count(
            min_hops.filter(col("hops") == hops)
        )
        if not frontier_size:
            break
        if len(recent_levels) == _PRUNE_INTERVAL:
            compacted_levels.append(materialize(_union(recent_levels)))
            visited = compacted_levels[-1].select(col("node").alias("dst"))
            edges = materialize(join_dimension(edges, visited, ["dst"], "anti"))
            recent_levels = []
        recent_levels.append(frontier)
    return _union(compacted_levels + recent_levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    Direction is ignored. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every
    node merges into its neighbour with the lowest hash, which shrinks the graph by a constant
    factor, so even a long chain takes only a logarithmic number of steps.
    """
    leader_maps = []
    for step in count():
        candidates = _edges_by_endpoint(edges).select(
            "node", explode(array("node", "other"))
        )
        min_hash_node = min_by("col", xxhash64(lit(step), "col"))
        leader_maps.append(
            materialize(candidates.groupBy("node").agg(min_hash_node.alias("leader")))
        )
        for endpoint in ("src", "dst"):
            joined = join_dimension(
                edges,
                leader_maps[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = joined.withColumn(endpoint, col("leader")).select("src", "dst")
        edges, num_edges = materialize_with_count(
            edges.filter(col("src") != col("dst"))
            .select(
                least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
            )
            .distinct()
        )
        if not num_edges:
            break

    roots = leader_maps[-1]
    for leader_map, next_map in zip(leader_maps[-2::-1], leader_maps[::-1]):
        leader_to_root = roots.select(
            col("node").alias("leader"), col("leader").alias("root")
        )
        roots = join_dimension(
            leader_map, leader_to_root, ["leader"], sized_like=next_map
        ).select("node", coalesce("root", "leader").alias("leader"))
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_dimension(roots, components, ["leader"], "inner").drop("leader")


def pagerank(
    edges: DataFrame, iterations: int, damping: float = 0.85, piece_edges: int = 2_000
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after a fixed number of iterations.

    Scores start uniform. A dangling node's score is redistributed to all nodes, so the scores
    always sum to 1. Edges are partitioned once, with hubs salted into buckets of about
    ``piece_edges`` edges, and only the scores are shuffled in each iteration.
    """
    degree, score = col("degree"), col("score")
    num_salts = ceil(degree / piece_edges)
    nodes = materialize(out_degrees(edges))
    num_nodes, num_dangling = nodes.agg(F.count("*"), count_if(degree == 0)).first()
    scores = nodes.withColumn("score", lit(1 / max(num_nodes, 1)))
    if num_nodes == 0:
        return scores.drop("degree")

    links = (
        join_dimension(edges.withColumnRenamed("src", "node"), nodes, ["node"], "inner")
        .select("node", assign_salt(num_salts, "dst").alias("piece"), "dst")
        .repartition(shuffle_partitions(edges.sparkSession), "node", "piece")
        .sortWithinPartitions("node", "piece")
        .persist()
    )
    dangling_mass = num_dangling / num_nodes
    try:
        for _ in range(iterations):
            shares = scores.filter(degree > 0).select(
                "node",
                explode_salts(num_salts).alias("piece"),
                (score / degree).alias("share"),
            )
            contributions = links.join(shares, ["node", "piece"]).select(
                col("dst").alias("node"), "share"
            )
            base_score = (1 - damping + damping * dangling_mass) / num_nodes
            updated_scores = (
                contributions.unionByName(nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max(degree).alias("degree"),
                    (base_score + damping * sum_or_zero("share")).alias("score"),
                )
            )
            observation = Observation()
            dangling_total = sum_or_zero(when(degree == 0, score)).alias("total")
            scores = checkpoint(updated_scores.observe(observation, dangling_total))
            dangling_mass = observation.get["total"]
    finally:
        links.unpersist()
    return scores.drop("degree")


def _edges_by_endpoint(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, with ``node``, ``other`` and ``outgoing``."""

    def build_endpoint(node_col: str, other_col: str) -> Column:
        outgoing = lit(node_col == "src").alias("outgoing")
        return struct(
            col(node_col).alias("node"), col(other_col).alias("other"), outgoing
        )

    return edges.select(
        inline(array(build_endpoint("src", "dst"), build_endpoint("dst", "src")))
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
