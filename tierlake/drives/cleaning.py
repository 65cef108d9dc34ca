"""Schema, validation rules and daily aggregation for raw drive readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tierlake.operators.cleaning import Rules
from tierlake.sources.tables import Table

READINGS = Table(
    "drive_days",
    "serial_number string, snapshot_date date, drive_model string, capacity_bytes bigint,"
    " failure int, reallocated_sectors bigint, power_on_hours bigint, temperature int",
)

# Sensors report 0 or 255 when they have no reading.
VALID_CELSIUS_RANGE = (1, 100)


def reading_rules() -> Rules:
    """Return validation rules requiring a non-null serial number, model and snapshot date."""
    return {
        "missing_drive": col("serial_number").isNotNull()
        & col("drive_model").isNotNull(),
        "missing_date": col("snapshot_date").isNotNull(),
    }


def drive_days(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per drive-day, keeping maximum valid values and flagging any failure."""

    def max_valid(name: str, is_valid: Column) -> Column:
        return F.max(when(is_valid, col(name))).alias(name)

    return readings.groupBy("serial_number", "snapshot_date", "drive_model").agg(
        max_valid("capacity_bytes", col("capacity_bytes") > 0),
        F.max((col("failure") == 1).cast("int")).alias("failure"),
        max_valid("reallocated_sectors", col("reallocated_sectors") >= 0),
        max_valid("power_on_hours", col("power_on_hours") >= 0),
        max_valid("temperature", col("temperature").between(*VALID_CELSIUS_RANGE)),
    )
