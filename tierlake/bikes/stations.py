"""Station occupancy and usage metrics, computed from deduplicated reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, struct, when

from tierlake.functions.numeric import sum_or_zero
from tierlake.functions.times import SECONDS_PER_HOUR
from tierlake.operators.joins import join_dimension
from tierlake.operators.sequences import with_window_columns


def occupancy(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each station's mean bike count and fill ratio, and how often it is empty or full."""
    station_stats = reports.groupBy("station_id").agg(
        count("*").alias("reports"),
        avg("bikes").alias("mean_bikes"),
        (count_if(col("bikes") == 0) / count("*")).alias("empty_share"),
        (count_if(col("docks") == 0) / count("*")).alias("full_share"),
    )
    return station_stats.join(directory, "station_id", "left").select(
        "station_id",
        "station_name",
        "capacity",
        "reports",
        "mean_bikes",
        "empty_share",
        "full_share",
        when(col("capacity") > 0, col("mean_bikes") / col("capacity")).alias(
            "mean_fill"
        ),
    )


def turnover(reports: DataFrame) -> DataFrame:
    """Compute the bikes taken and returned at each station, and its longest reporting gap.

    The counts are lower bounds: a bike taken and another returned between two reports cancel out.
    """
    with_previous = _with_previous_report(reports)
    bike_delta = col("bikes") - col("previous_bikes")
    return with_previous.groupBy("station_id").agg(
        count("*").alias("reports"),
        sum_or_zero(when(bike_delta < 0, -bike_delta)).alias("bikes_taken"),
        sum_or_zero(when(bike_delta > 0, bike_delta)).alias("bikes_returned"),
        F.max("gap_seconds").alias("longest_gap_seconds"),
    )


def downtime(reports: DataFrame) -> DataFrame:
    """Sum each station's time without bikes or free docks, carrying status forward between reports.

    Unlike the shares in :func:`occupancy`, these durations are not biased by reporting frequency.
    """
    gap = col("gap_seconds")
    is_empty = col("previous_bikes") == 0
    is_full = col("previous_docks") == 0
    return (
        _with_previous_report(reports)
        .groupBy("station_id")
        .agg(
            sum_or_zero(gap).alias("observed_seconds"),
            sum_or_zero(when(is_empty & ~is_full, gap)).alias("empty_seconds"),
            sum_or_zero(when(is_full & ~is_empty, gap)).alias("full_seconds"),
            sum_or_zero(when(is_empty & is_full, gap)).alias("out_of_service_seconds"),
        )
    )


def hourly_totals(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Sum the closing bike counts and capacities of the stations that reported in each hour."""
    hour_start = col("last_reported") - col("last_reported") % SECONDS_PER_HOUR
    station_hours = reports.groupBy(hour_start.alias("hour_start"), "station_id").agg(
        count("*").alias("reports"),
        F.max(struct("last_reported", "bikes")).alias("last"),
    )
    capacities = directory.select(
        "station_id", greatest("capacity", lit(0)).alias("capacity")
    )
    return (
        join_dimension(station_hours, capacities, ["station_id"])
        .groupBy("hour_start")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("stations"),
            count_if(col("capacity").isNull()).alias("undescribed_stations"),
            F.sum("last.bikes").alias("closing_bikes"),
            sum_or_zero("capacity").alias("capacity"),
        )
    )


def _with_previous_report(reports: DataFrame) -> DataFrame:
    order_by = ["last_reported", "bikes", "docks"]
    lag_columns = {f"previous_{name}": col(name) for name in order_by}
    lagged = with_window_columns(
        reports, ["station_id"], order_by, previous=lag_columns
    )
    return lagged.withColumn(
        "gap_seconds", col("last_reported") - col("previous_last_reported")
    )
