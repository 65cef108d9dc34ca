"""Bike-share batch job: flatten raw JSON documents and publish per-station metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tierlake.bikes import feeds, stations
from tierlake.bikes.feeds import INFORMATION_FEED, POLLS, STATUS_FEED
from tierlake.functions.times import to_utc_timestamp_ntz
from tierlake.plans.execution import run_concurrently
from tierlake.sources.files import exists, find_input
from tierlake.sources.layers import Lake


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in the ``station_status`` and ``station_information`` inputs as one poll.

    The poll ID is a hash of the file path and the fetch time is the file's modification time, so a
    collector only needs to save the raw responses.
    """

    def read_feed(feed: str) -> DataFrame:
        path = find_input(spark, input_dir, feed)
        return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
            xxhash64("_metadata.file_path").alias("poll_id"),
            to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
                "fetched_at"
            ),
            lit(feed).alias("feed"),
            col("value").alias("body"),
        )

    return read_feed(STATUS_FEED).unionByName(read_feed(INFORMATION_FEED))


def read_polls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read polls from the JSON Lines input ``bike_feeds``, or from raw documents if it is missing.

    A malformed line fails the job, since it indicates a collector bug rather than bad feed data.
    """
    if not exists(spark, f"{input_dir}/{POLLS.name}"):
        return read_documents(spark, input_dir)
    return spark.read.schema(POLLS.schema).json(
        f"{input_dir}/{POLLS.name}", mode="FAILFAST"
    )


def run(input_dir: str, lake: Lake) -> DataFrame:
    """Flatten collected polls, publish station usage metrics and return the hourly totals.

    Documents without a parseable station list are quarantined. The ``polls`` report records the
    poll count for each outcome.
    """
    polls = lake.land(POLLS.name, read_polls(lake.spark, input_dir))
    stored = run_concurrently(
        lake.spark,
        {
            "audit": lambda: feeds.audit_polls(polls, lake),
            "reports": lambda: lake.store(
                "station_reports", feeds.get_distinct_reports(polls)
            ),
            "directory": lambda: lake.store(
                "station_directory", feeds.build_station_directory(polls)
            ),
        },
    )
    reports = stored["reports"]
    directory = stored["directory"]
    published = lake.publish_all(
        {
            "bike_feed_audit": (stored["audit"], ["feed", "outcome"]),
            "bike_hourly_totals": (
                stations.hourly_totals(reports, directory),
                ["hour_start"],
            ),
            "bike_station_directory": (directory, ["station_id"]),
            "bike_station_occupancy": (
                stations.occupancy(reports, directory),
                ["station_id"],
            ),
            "bike_station_turnover": (stations.turnover(reports), ["station_id"]),
            "bike_station_downtime": (stations.downtime(reports), ["station_id"]),
        }
    )
    outcome_counts = published["bike_feed_audit"].groupBy("outcome").sum("polls")
    lake.report("polls", dict(outcome_counts.collect()))
    return published["bike_hourly_totals"]
