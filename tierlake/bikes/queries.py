"""Bike-share queries that read the raw ``bike_feeds`` table directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.bikes import feeds, stations
from tierlake.bikes.feeds import POLLS
from tierlake.sources.layers import Lake


def bike_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the status documents as a flat table with one row per station entry."""
    return feeds.store_status(POLLS.read(spark, data_dir), Lake.scratch(spark))


def bike_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the collected documents and quarantine the invalid ones."""
    return feeds.audit_polls(POLLS.read(spark, data_dir), Lake.scratch(spark))


def bike_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name, location and capacity of each station."""
    return feeds.build_station_directory(POLLS.read(spark, data_dir))


def bike_station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean occupancy and how often it is empty or full."""
    polls = POLLS.read(spark, data_dir)
    return stations.occupancy(
        feeds.get_distinct_reports(polls), feeds.build_station_directory(polls)
    )


def bike_station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes taken and returned at each station, and its longest reporting gap."""
    return stations.turnover(feeds.get_distinct_reports(POLLS.read(spark, data_dir)))


def bike_station_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of seconds each station was empty, full or out of service."""
    return stations.downtime(feeds.get_distinct_reports(POLLS.read(spark, data_dir)))
