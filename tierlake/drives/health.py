"""Per-drive health time series.

Readings are first aggregated by drive and day, so the date range bounds each window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag

from tierlake.drives.cleaning import VALID_CELSIUS_RANGE
from tierlake.functions.periods import lag_by_period
from tierlake.functions.times import month_number, month_start


def sector_growth(readings: DataFrame) -> DataFrame:
    """Return the days when a drive's reallocated sector count rose from its previous reading."""
    daily = _daily_peak(
        readings.filter(col("reallocated_sectors") >= 0), "reallocated_sectors"
    )
    drive_window = Window.partitionBy("serial_number").orderBy("snapshot_date")
    days_since_previous = datediff(
        "snapshot_date", lag("snapshot_date").over(drive_window)
    )
    deltas = daily.select(
        "serial_number",
        "snapshot_date",
        col("peak").alias("sectors"),
        (col("peak") - lag("peak").over(drive_window)).alias("added_sectors"),
        days_since_previous.alias("days_since_previous"),
    )
    return deltas.filter(col("added_sectors") > 0)


def monthly_temperatures(readings: DataFrame) -> DataFrame:
    """Aggregate each drive's daily peak temperatures by month and add the previous month's mean."""
    valid_readings = readings.filter(col("temperature").between(*VALID_CELSIUS_RANGE))
    # Repartition by drive so the monthly aggregation and the window share one shuffle.
    monthly = (
        _daily_peak(valid_readings, "temperature")
        .repartition("serial_number")
        .groupBy(
            "serial_number", month_start(col("snapshot_date")).alias("month_start")
        )
        .agg(
            count("*").alias("measured_days"),
            avg("peak").alias("mean_temperature"),
            F.min("peak").alias("min_temperature"),
            F.max("peak").alias("max_temperature"),
        )
    )
    month = month_number(col("month_start"))
    previous_mean = lag_by_period("mean_temperature", ["serial_number"], month)
    return monthly.withColumn("previous_mean", previous_mean)


def _daily_peak(readings: DataFrame, metric: str) -> DataFrame:
    return readings.groupBy("serial_number", "snapshot_date").agg(
        F.max(metric).alias("peak")
    )
