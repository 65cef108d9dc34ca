"""Failure rate metrics for drive models.

Readings are deduplicated per drive-day. A drive-day is a failure if any reading reports one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    trunc,
    when,
)

from tierlake.functions.periods import lag_by_period, running_total
from tierlake.functions.times import month_number, month_start

DAYS_PER_YEAR = 365
HOURS_PER_YEAR = 24 * DAYS_PER_YEAR


def failure_rates_by_model(readings: DataFrame) -> DataFrame:
    """Count drives, drive-days and failures per model, with daily and annualized (%) rates."""
    totals = (
        _monthly_day_bitmaps(readings)
        .groupBy("drive_model")
        .agg(
            count_distinct("serial_number").alias("drives"), *_day_and_failure_counts()
        )
    )
    failures = col("failures")
    days = col("observed_days")
    return totals.withColumns(
        {
            "daily_rate": failures / days,
            "annual_rate_pct": _annualized_failure_pct(failures, days),
        }
    )


def failure_rates_by_wear(drive_days: DataFrame) -> DataFrame:
    """Compute the annualized failure rate (%) by full service years and reallocated sector status.

    Useful for deciding when to replace a drive proactively. Each grouping column is null for days
    on which the drive did not report the underlying attribute.
    """
    totals = drive_days.groupBy(
        floor(col("power_on_hours") / HOURS_PER_YEAR).alias("service_years"),
        (col("reallocated_sectors") > 0).alias("has_reallocated"),
    ).agg(
        count("*").alias("observed_days"),
        count_if(col("failure") == 1).alias("failures"),
    )
    rate = _annualized_failure_pct(col("failures"), col("observed_days"))
    return totals.withColumn("annual_rate_pct", rate)


def quarterly_trend(readings: DataFrame) -> DataFrame:
    """Compute quarterly, previous-quarter and cumulative annualized failure rates (%) per model."""
    model_keys = ["drive_model"]
    quarter = month_number(col("quarter_start"))
    quarterly = (
        _monthly_day_bitmaps(readings)
        .groupBy(*model_keys, trunc("month", "quarter").alias("quarter_start"))
        .agg(*_day_and_failure_counts())
        .withColumn(
            "annual_rate_pct",
            _annualized_failure_pct(col("failures"), col("observed_days")),
        )
    )
    failures, days = (
        running_total(name, model_keys, quarter)
        for name in ("failures", "observed_days")
    )
    return quarterly.withColumns(
        {
            "previous_rate_pct": lag_by_period(
                "annual_rate_pct", model_keys, quarter, steps=3
            ),
            "to_date_rate_pct": _annualized_failure_pct(failures, days),
        }
    )


def monthly_fleet(drive_days: DataFrame) -> DataFrame:
    """Count drive-days, failures, drives and drives with reallocated sectors per month."""
    month = month_start(col("snapshot_date")).alias("month_start")
    per_drive = drive_days.groupBy(month, "serial_number").agg(
        count("*").alias("days"),
        count_if(col("failure") == 1).alias("failures"),
        bool_or(col("reallocated_sectors") > 0).alias("is_worn"),
    )
    return per_drive.groupBy("month_start").agg(
        F.sum("days").alias("observed_days"),
        F.sum("failures").alias("failures"),
        count("*").alias("drives"),
        count_if("is_worn").alias("worn_drives"),
        _annualized_failure_pct(F.sum("failures"), F.sum("days")).alias(
            "annual_rate_pct"
        ),
    )


def _monthly_day_bitmaps(readings: DataFrame) -> DataFrame:
    """Build bitmaps of observed days and failure days per drive and month.

    Bitwise OR is idempotent, so this deduplicates readings while shuffling one row per month
    rather than per day.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(snapshot_date))")
    month = month_start(col("snapshot_date")).alias("month")
    return readings.groupBy("drive_model", "serial_number", month).agg(
        bit_or(day_bit).alias("observed"),
        bit_or(when(col("failure") == 1, day_bit).otherwise(0)).alias("failed"),
    )


def _day_and_failure_counts() -> list[Column]:
    return [
        F.sum(bit_count("observed")).alias("observed_days"),
        F.sum(bit_count("failed")).alias("failures"),
    ]


def _annualized_failure_pct(failures: Column, days: Column) -> Column:
    return 100 * DAYS_PER_YEAR * failures / days
