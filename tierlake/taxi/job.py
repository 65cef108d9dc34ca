"""Taxi ETL job: load monthly trips and the zone lookup into silver, then publish analyses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.cleaning import removal_summary
from tierlake.plans.execution import run_concurrently
from tierlake.sources.delimited import FREE_TEXT_CSV, read_csv, filter_well_formed
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake
from tierlake.sources.tables import read_checked_parquet
from tierlake.taxi import analyses, fares
from tierlake.taxi.cleaning import (
    OPTIONAL_COLUMNS,
    TRIPS,
    ZONES,
    duration_seconds,
    pickup_month,
    trip_rules,
    clean_trips,
)


def read_trip_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all monthly Parquet files from the ``taxi_trips`` input into one DataFrame.

    ``file_month`` and ``service`` may be data or partition columns. The congestion fee is null for
    files that predate it. A file missing any other column fails schema validation.
    """
    path = find_input(spark, input_dir, TRIPS.name)
    return read_checked_parquet(spark, path, TRIPS.schema, optional=OPTIONAL_COLUMNS)


def read_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the zone lookup table from the ``taxi_zones`` CSV input."""
    path = find_input(spark, input_dir, ZONES.name)
    return filter_well_formed(read_csv(spark, path, ZONES.schema, FREE_TEXT_CSV))


def store_trips(raw_trips: DataFrame, lake: Lake) -> DataFrame:
    """Store the valid trips with their duration in the silver layer, partitioned by file month."""
    trips = clean_trips(raw_trips).withColumn(
        "duration_minutes", duration_seconds() / 60
    )
    return lake.store(TRIPS.name, trips, partition_by=["file_month"])


def load_trips(input_dir: str, lake: Lake) -> DataFrame:
    """Load only the monthly trip files into the silver layer."""
    return store_trips(read_trip_files(lake.spark, input_dir), lake)


def run(input_dir: str, lake: Lake) -> DataFrame:
    """Clean the trips and publish five analyses; return the monthly report per borough.

    The ``cleaning`` report counts the removed trips by reason.
    """
    spark = lake.spark
    raw_trips = read_trip_files(spark, input_dir)
    raw_zones = read_zones(spark, input_dir)
    zones = lake.store(ZONES.name, raw_zones)
    trips = store_trips(raw_trips, lake)

    def report_cleaning() -> None:
        lake.report("cleaning", removal_summary(raw_trips, trip_rules(), trips.count()))

    def publish_anomalies() -> None:
        lake.publish(
            "taxi_fare_anomalies",
            fares.find_fare_anomalies(trips),
            ["pickup_at", "dropoff_at"],
        )

    summaries = {
        "taxi_revenue_by_hour": (analyses.revenue_by_hour(trips), ["hour_of_day"]),
        "taxi_tip_by_zone": (analyses.tip_by_zone(trips, zones), ["pu_location_id"]),
        "taxi_duration_by_weekday": (
            analyses.duration_by_weekday(trips),
            ["iso_weekday"],
        ),
        "taxi_top_routes": (analyses.top_routes(trips, zones), ["route_rank"]),
        "taxi_borough_report": (
            analyses.borough_totals(trips, zones, pickup_month()),
            ["pickup_month", "borough"],
        ),
    }
    results = run_concurrently(
        spark,
        {
            "cleaning": report_cleaning,
            "anomalies": publish_anomalies,
            "summaries": partial(lake.publish_all, summaries, single_file=True),
        },
    )
    return results["summaries"]["taxi_borough_report"]
