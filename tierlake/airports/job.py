"""Airport ETL job: build airport profiles from route, airport and airline CSV inputs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierlake.airports import network, routes
from tierlake.airports.network import ROUTES
from tierlake.airports.routes import AIRLINES, AIRPORTS
from tierlake.operators.cleaning import removal_summary
from tierlake.plans.execution import run_concurrently
from tierlake.sources.delimited import (
    FREE_TEXT_CSV,
    csv_rules,
    filter_malformed,
    read_csv,
    filter_well_formed,
)
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake
from tierlake.sources.tables import Table

GRAPH_METRICS = {
    "airport_degrees": network.degrees,
    "airport_components": network.components,
    "airport_hops_from_hub": network.hops_from_hub,
    "airport_importance": network.importance,
}


def load_tables(input_dir: str, lake: Lake) -> list[DataFrame]:
    """Load the routes, airports and airlines into the silver layer, and return them in that order.

    Malformed records are quarantined, and the ``cleaning`` report records the number of dropped
    rows by table and reason.
    """
    spark = lake.spark
    cleaning_specs = {
        ROUTES: (routes.clean_routes, routes.route_rules()),
        AIRPORTS: (
            routes.clean_airports,
            {"missing_id": col("airport_id").isNotNull()},
        ),
        AIRLINES: (
            routes.clean_airlines,
            {"missing_id": col("airline_id").isNotNull()},
        ),
    }
    paths = {
        table: find_input(spark, input_dir, table.name) for table in cleaning_specs
    }
    raw_dfs = {
        table: read_csv(spark, paths[table], table.schema, FREE_TEXT_CSV)
        for table in paths
    }

    def ingest_table(table: Table) -> tuple[DataFrame, dict]:
        landed_df, (clean_fn, rules) = (
            lake.land(table.name, raw_dfs[table]),
            cleaning_specs[table],
        )
        lake.quarantine(table.name, filter_malformed(landed_df))
        silver_df = lake.store(table.name, clean_fn(filter_well_formed(landed_df)))
        return silver_df, removal_summary(
            landed_df, {**csv_rules(), **rules}, silver_df.count()
        )

    results = run_concurrently(
        spark, {table.name: partial(ingest_table, table) for table in cleaning_specs}
    )
    lake.report("cleaning", {name: summary for name, (_, summary) in results.items()})
    return [silver_df for silver_df, _ in results.values()]


def run(input_dir: str, lake: Lake) -> DataFrame:
    """Publish four graph metrics for the route network and return its airport profiles."""
    flight_routes, airports, airlines = load_tables(input_dir, lake)
    legs = lake.store("legs", network.distinct_legs(flight_routes))

    def publish_metric(name: str) -> DataFrame:
        return lake.publish(name, GRAPH_METRICS[name](legs), ["airport_id"])

    metrics = run_concurrently(
        lake.spark, {name: partial(publish_metric, name) for name in GRAPH_METRICS}
    )
    departures = routes.departure_profiles(flight_routes, airports, airlines)
    profiles = (
        airports.drop("position")
        .join(metrics["airport_degrees"].drop("neighbours"), "airport_id", "right")
        .join(departures, "airport_id", "left")
        .join(metrics["airport_components"].drop("component_size"), "airport_id")
    )
    return lake.publish("airport_profiles", profiles, ["airport_id"])
