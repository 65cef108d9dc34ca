"""Airport queries that run directly on a directory of raw route, airport and airline tables."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.airports import network, routes
from tierlake.airports.network import ROUTES
from tierlake.airports.routes import AIRLINES, AIRPORTS
from tierlake.plans.lineage import materialize


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.distinct_legs(ROUTES.read(spark, data_dir))


def _read_clean_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        routes.clean_routes(ROUTES.read(spark, data_dir)),
        routes.clean_airports(AIRPORTS.read(spark, data_dir)),
        routes.clean_airlines(AIRLINES.read(spark, data_dir)),
    )


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's out-degree, in-degree and neighbour count."""
    return network.degrees(_read_legs(spark, data_dir))


def two_hop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all airport pairs with a one-stop connection."""
    return network.one_stop_connections(materialize(_read_legs(spark, data_dir)))


def airport_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the busiest hub to each airport."""
    return network.hops_from_hub(materialize(_read_legs(spark, data_dir)))


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network."""
    return network.components(materialize(_read_legs(spark, data_dir)))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.importance(materialize(_read_legs(spark, data_dir)))


def flight_route_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich routes with airline names, airport names and distances."""
    return routes.build_route_facts(*_read_clean_tables(spark, data_dir))


def airline_network_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each airline's network coverage, hub and exclusive routes."""
    return routes.airline_profiles(*_read_clean_tables(spark, data_dir))
