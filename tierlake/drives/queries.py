"""Disk drive queries that read the raw ``drive_days`` table directly from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.drives import early_warning, health, reliability
from tierlake.drives.cleaning import READINGS, drive_days


def drive_failure_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's failure rate, per drive-day and annualized."""
    return reliability.failure_rates_by_model(READINGS.read(spark, data_dir))


def drive_failure_rate_by_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates by years in service, with and without reallocated sectors."""
    return reliability.failure_rates_by_wear(drive_days(READINGS.read(spark, data_dir)))


def drive_quarterly_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's quarterly failure rate with its prior-quarter and cumulative rates."""
    return reliability.quarterly_trend(READINGS.read(spark, data_dir))


def drive_health_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a drive's reallocated sector count increased."""
    return health.sector_growth(READINGS.read(spark, data_dir))


def drive_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly temperature time series for each drive."""
    return health.monthly_temperatures(READINGS.read(spark, data_dir))


def drive_failure_early_warning(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each drive's daily risk of failing within two weeks, training on pre-cutoff data."""
    return early_warning.score_from_date(READINGS.read(spark, data_dir), cutoff_date)
