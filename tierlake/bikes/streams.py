"""Streaming jobs over incoming polls. Each returns its stored result once the query stops.

Except for :func:`publish_closed_hours`, results are independent of poll order and batching, and
all state is kept in tables rather than in memory.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tierlake.bikes.feeds import (
    POLLS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    get_valid_status_entries,
)
from tierlake.functions.numeric import sum_or_zero
from tierlake.functions.times import SECONDS_PER_HOUR, epoch_seconds
from tierlake.operators.cleaning import deduplicate_by_max
from tierlake.operators.joins import join_dimension
from tierlake.plans.lineage import materialize
from tierlake.sources.keyed_table import combine_by_column
from tierlake.sources.layers import Lake
from tierlake.streaming.archive import Archive
from tierlake.streaming.file_stream import FileStream
from tierlake.streaming.windows import deduplicate_per_window

_ALERT_SCHEMA = f"{REPORT_SCHEMA}, alert string, station_name string, latitude double, longitude double"
_HOURLY_SCHEMA = (
    "station_id bigint, hour_start bigint, reports bigint, bikes_sum double, min_bikes bigint,"
    " max_bikes bigint"
)
_FINALIZED_HOURLY_SCHEMA = _HOURLY_SCHEMA.replace("bikes_sum", "mean_bikes")


def archive_reports(source: FileStream, lake: Lake) -> DataFrame:
    """Archive each station report exactly once."""
    archive = _open_archive(lake, "reports", REPORT_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        archive.append_new(batch.distinct(), batch_id)

    source.for_each_batch(
        _read_report_stream(source, lake),
        process_batch,
        lake.progress_folder("reports"),
    )
    return archive.read()


def track_latest_status(source: FileStream, lake: Lake) -> DataFrame:
    """Upsert each station's latest report, breaking ties by most bikes, then most docks."""
    latest = lake.keyed_table("latest_status", REPORT_SCHEMA, ["station_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest.merge(deduplicate_by_max(batch, latest.keys, latest.values))

    checkpoint_dir = lake.progress_folder("latest_status")
    source.for_each_batch(
        _read_report_stream(source, lake), process_batch, checkpoint_dir
    )
    return latest.read()


def track_hourly_availability(source: FileStream, lake: Lake) -> DataFrame:
    """Update bike availability per station and event-time hour, counting each report once."""
    processed_reports = _open_archive(lake, "counted_reports", REPORT_SCHEMA)
    hourly = lake.keyed_table(
        "hourly_availability", _HOURLY_SCHEMA, ["hour_start", "station_id"]
    )
    hour_start = col("last_reported") - col("last_reported") % SECONDS_PER_HOUR
    merge_stats = combine_by_column(
        reports=operator.add,
        bikes_sum=operator.add,
        min_bikes=least,
        max_bikes=greatest,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_reports = processed_reports.append_new(batch.distinct(), batch_id)
        batch_stats = new_reports.groupBy(
            "station_id", hour_start.alias("hour_start")
        ).agg(
            count("*").alias("reports"),
            F.sum(col("bikes").cast("double")).alias("bikes_sum"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
        )
        hourly.merge(batch_stats, merge_stats, batch_id)

    checkpoint_dir = lake.progress_folder("hourly_availability")
    source.for_each_batch(
        _read_report_stream(source, lake), process_batch, checkpoint_dir
    )
    mean_bikes = (col("bikes_sum") / col("reports")).alias("mean_bikes")
    return hourly.read().select(
        "station_id", "hour_start", "reports", mean_bikes, "min_bikes", "max_bikes"
    )


def raise_alerts(source: FileStream, directory: DataFrame, lake: Lake) -> DataFrame:
    """Store one alert per report with no bikes or no docks, including station name and location."""
    alerts = _open_archive(lake, "alerts", _ALERT_SCHEMA)
    station_lookup = materialize(
        directory.select("station_id", "station_name", "latitude", "longitude")
    )
    is_empty = col("bikes") == 0
    is_full = col("docks") == 0
    alert_type = (
        when(is_empty & is_full, "out_of_service")
        .when(is_empty, "empty")
        .otherwise("full")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        alerts.append_new(
            join_dimension(batch.distinct(), station_lookup, ["station_id"]), batch_id
        )

    alert_stream = (
        _read_report_stream(source, lake)
        .filter(is_empty | is_full)
        .withColumn("alert", alert_type)
    )
    source.for_each_batch(alert_stream, process_batch, lake.progress_folder("alerts"))
    return alerts.read()


def publish_closed_hours(
    source: FileStream, lake: Lake, grace_seconds: int = 600
) -> DataFrame:
    """Publish each station-hour once, when event time reaches ``grace_seconds`` past its end.

    Late reports for a published hour are dropped, so only open windows are held in state. All
    reports are still archived. ``late_reports``, repeated on every row, counts the distinct reports
    up to the last published hour that no window includes. Reports timestamped more than
    ``grace_seconds`` after their poll are quarantined and counted in ``future_reports``; otherwise
    one station's clock skew would advance the watermark and close every other station's windows.
    """
    kind = col("kind")
    is_future = col("last_reported") - epoch_seconds(col("fetched_at")) > grace_seconds
    reports = get_valid_status_entries(source.read(lake.spark, POLLS.schema)).select(
        *REPORT_COLUMNS, when(is_future, "future").otherwise("timely").alias("kind")
    )
    timely_reports = reports.filter(kind == "timely").select(
        *REPORT_COLUMNS, timestamp_seconds("last_reported").alias("reported_at")
    )
    hourly = (
        deduplicate_per_window(
            timely_reports, "reported_at", "1 hour", f"{grace_seconds} seconds"
        )
        .groupBy("station_id", "window")
        .agg(
            count("*").alias("reports"),
            avg("bikes").alias("mean_bikes"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
        )
        .withColumn("window", unix_seconds("window.start"))
        .withColumnRenamed("window", "hour_start")
    )
    output_dir = f"{lake.root}/windows/closed_hours"
    quarantine_dir = f"{lake.root}/quarantine"
    tables = {
        "hour": Archive(
            lake.spark,
            f"{output_dir}/hours",
            _FINALIZED_HOURLY_SCHEMA,
            _epoch_hour("hour_start"),
        ),
        "timely": Archive(
            lake.spark, f"{output_dir}/reports", REPORT_SCHEMA, _epoch_hour()
        ),
        "future": Archive(
            lake.spark, f"{quarantine_dir}/future_reports", REPORT_SCHEMA, _epoch_hour()
        ),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.distinct().persist()
        try:
            for name, table in tables.items():
                columns = hourly.columns if name == "hour" else REPORT_COLUMNS
                table.append_new(
                    deduplicated.filter(kind == name).select(*columns), batch_id
                )
        finally:
            deduplicated.unpersist()

    combined = hourly.withColumn("kind", lit("hour")).unionByName(
        reports, allowMissingColumns=True
    )
    source.for_each_batch(combined, process_batch, lake.progress_folder("closed_hours"))
    published = tables["hour"].read("period")
    last_hour, included_count = published.agg(
        F.max("period"), sum_or_zero("reports")
    ).first()
    expected_count = (
        tables["timely"].read("period").filter(col("period") <= last_hour).count()
    )
    return published.select(
        *hourly.columns,
        lit(expected_count - included_count).cast("bigint").alias("late_reports"),
        lit(tables["future"].read().count()).cast("bigint").alias("future_reports"),
    )


def _read_report_stream(source: FileStream, lake: Lake) -> DataFrame:
    return get_valid_status_entries(source.read(lake.spark, POLLS.schema)).select(
        *REPORT_COLUMNS
    )


def _open_archive(lake: Lake, name: str, schema: str) -> Archive:
    return Archive(
        lake.spark, f"{lake.root}/archive/{name}", schema, _epoch_hour(), REPORT_COLUMNS
    )


def _epoch_hour(seconds_column: str = "last_reported") -> Column:
    return expr(f"{seconds_column} div {SECONDS_PER_HOUR}")
