"""Parse the JSON documents that a collector fetches from bike-share networks.

A malformed document yields no entries, and a value of the wrong type becomes null without affecting
other fields. Field names are case-sensitive and unknown fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    from_json,
    posexplode,
    transform,
    when,
)

from tierlake.functions.numeric import sum_or_zero
from tierlake.functions.text import is_json, parse_strict_json
from tierlake.operators.cleaning import deduplicate_by_max
from tierlake.plans.lineage import checkpoint
from tierlake.sources.layers import Lake
from tierlake.sources.tables import Table

POLLS = Table(
    "bike_feeds", "poll_id bigint, fetched_at timestamp_ntz, feed string, body string"
)

STATUS_FEED = "station_status"
INFORMATION_FEED = "station_information"

# Element schemas for each feed's data.stations array.
STATUS_ENTRY_SCHEMA = """struct<
    station_id: bigint, last_reported: bigint, is_renting: bigint,
    num_bikes_available: bigint, num_docks_available: bigint,
    bike_types: struct<mechanical: bigint, ebike: bigint>>"""
INFORMATION_ENTRY_SCHEMA = "struct<station_id: bigint, name: string, lat: double, lon: double, capacity: bigint>"

REPORT_COLUMNS = ("station_id", "last_reported", "bikes", "docks")
REPORT_SCHEMA = ", ".join(f"{name} bigint" for name in REPORT_COLUMNS)


def flatten_status_entries(polls: DataFrame) -> DataFrame:
    """Flatten status polls to one row per station entry, without cleaning. Supports streaming."""
    entry = col("entry")
    return _entries(polls, STATUS_FEED, STATUS_ENTRY_SCHEMA).select(
        "poll_id",
        "entry_no",
        "fetched_at",
        entry["station_id"].alias("station_id"),
        entry["last_reported"].alias("last_reported"),
        entry["num_bikes_available"].alias("bikes"),
        entry["bike_types"]["mechanical"].alias("mechanical_bikes"),
        entry["bike_types"]["ebike"].alias("electric_bikes"),
        entry["num_docks_available"].alias("docks"),
        entry["is_renting"].alias("is_renting"),
    )


def get_valid_status_entries(polls: DataFrame) -> DataFrame:
    """Return status entries with a non-null, non-negative station ID, timestamp and counts."""
    is_valid = " AND ".join(f"{name} >= 0" for name in REPORT_COLUMNS)
    return flatten_status_entries(polls).filter(is_valid)


def get_distinct_reports(polls: DataFrame) -> DataFrame:
    """Return valid station reports, deduplicated across polls."""
    return get_valid_status_entries(polls).select(*REPORT_COLUMNS).distinct()


def build_station_directory(polls: DataFrame) -> DataFrame:
    """Return each station's latest metadata, with all fields from one information feed entry."""
    entry = col("entry")
    station_info = _entries(polls, INFORMATION_FEED, INFORMATION_ENTRY_SCHEMA).select(
        entry["station_id"].alias("station_id"),
        entry["name"].alias("station_name"),
        entry["lat"].alias("latitude"),
        entry["lon"].alias("longitude"),
        entry["capacity"].alias("capacity"),
        col("fetched_at").alias("described_at"),
        "poll_id",
        "entry_no",
    )
    order_by = ["described_at", "poll_id", "entry_no"]
    latest = deduplicate_by_max(
        station_info.dropna(subset="station_id"), ["station_id"], order_by
    )
    return latest.drop("poll_id", "entry_no")


def store_status(polls: DataFrame, lake: Lake) -> DataFrame:
    """Deduplicate and flatten the status polls, then write them to the silver layer."""
    deduplicated = polls.filter(col("feed") == STATUS_FEED).dropDuplicates(["poll_id"])
    return lake.store("station_status", flatten_status_entries(deduplicated))


def audit_polls(polls: DataFrame, lake: Lake) -> DataFrame:
    """Count each feed's polls by outcome, and quarantine those without a parseable station list."""
    body = col("body")
    entry_count = col("entries")
    outcome = (
        when(entry_count > 0, "ok")
        .when(entry_count == 0, "empty_list")
        .when(body.isNull() | (body == ""), "no_body")
        .when(is_json(body), "no_station_list")
        .otherwise("not_json")
    )
    # Keep the body only for polls that will be quarantined, to reduce shuffle size.
    classified = polls.withColumn(
        "entries", array_size(_parse_station_list("string"))
    ).withColumns({"outcome": outcome, "body": when(entry_count.isNull(), body)})
    deduplicated = checkpoint(
        classified.groupBy(*classified.columns).agg(count("*").alias("copies"))
    )
    lake.quarantine(
        POLLS.name, deduplicated.filter(entry_count.isNull()).drop("entries")
    )
    return deduplicated.groupBy("feed", "outcome").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("polls"),
        sum_or_zero(entry_count).alias("entries"),
    )


def _entries(polls: DataFrame, feed: str, entry_schema: str) -> DataFrame:
    """Explode a feed's polls to one row per station ``entry``, with a 1-based ``entry_no``."""
    # A single non-object element fails the whole array; only then fall back to per-element parsing.
    stations = coalesce(
        _parse_station_list(entry_schema),
        transform(
            _parse_station_list("string"), lambda text: from_json(text, entry_schema)
        ),
    )
    exploded = polls.filter(col("feed") == feed).select(
        "poll_id", "fetched_at", posexplode(stations).alias("entry_no", "entry")
    )
    return exploded.withColumn("entry_no", col("entry_no") + 1)


def _parse_station_list(element_type: str) -> Column:
    document = parse_strict_json(
        col("body"), f"struct<data: struct<stations: array<{element_type}>>>"
    )
    return document["data"]["stations"]
