"""Graph metrics for the route network: degrees, connectivity, hop counts and PageRank.

All metrics except :func:`degrees` scan ``legs`` repeatedly, so pass a materialised DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tierlake.operators import graphs
from tierlake.plans.lineage import materialize
from tierlake.sources.tables import Table

ROUTES = Table(
    "flight_routes",
    "airline_id bigint, source_airport_id bigint, dest_airport_id bigint, codeshare string,"
    " stops int, equipment string",
)

PAGERANK_ITERATIONS = 20


def distinct_legs(routes: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` edges between airports, excluding self-loops."""
    edges = routes.select("source_airport_id", "dest_airport_id").toDF("src", "dst")
    return edges.filter(col("src") != col("dst")).distinct()


def degrees(legs: DataFrame) -> DataFrame:
    """Compute each airport's out-degree, in-degree and neighbour count in either direction."""
    return graphs.degrees(legs).withColumnRenamed("node", "airport_id")


def one_stop_connections(legs: DataFrame) -> DataFrame:
    """Find airport pairs with a one-stop connection and count their transfer airports."""
    return graphs.two_hop_pairs(legs).toDF(
        "source_airport_id",
        "dest_airport_id",
        "transfer_airports",
        "first_transfer_id",
        "has_direct",
    )


def hops_from_hub(legs: DataFrame) -> DataFrame:
    """Compute minimum hops from the airport with the highest out-degree; null if unreachable."""
    out_degrees = materialize(graphs.out_degrees(legs))
    hub = out_degrees.orderBy(desc("degree"), "node").limit(1).select("node")
    return out_degrees.join(
        graphs.shortest_hop_counts(legs, hub), "node", "left"
    ).select(col("node").alias("airport_id"), hub.scalar().alias("hub_id"), "hops")


def components(legs: DataFrame) -> DataFrame:
    """Return the ID and size of each airport's connected component."""
    return graphs.connected_components(legs).toDF(
        "airport_id", "component_id", "component_size"
    )


def importance(legs: DataFrame, iterations: int = PAGERANK_ITERATIONS) -> DataFrame:
    """Compute each airport's PageRank, its visit probability in a random walk over the legs."""
    return graphs.pagerank(legs, iterations).toDF("airport_id", "importance")
