"""The drive job: daily CSV snapshots to a clean layer to failure rates and health series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierlake.drives import health, reliability
from tierlake.drives.cleaning import READINGS, drive_days, reading_rules
from tierlake.functions.times import month_start
from tierlake.operators.cleaning import removal_summary, filter_valid_rows
from tierlake.sources.delimited import CsvDialect, csv_rules, read_csv
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake

SNAPSHOT_CSV = CsvDialect(multiline=True, keeps_empty_text=True)


def load_days(input_dir: str, lake: Lake) -> DataFrame:
    """Load the CSV input ``drive_days`` into the silver layer, partitioned by month.

    The report ``cleaning`` says how many readings were removed for which reason.
    """
    path = find_input(lake.spark, input_dir, READINGS.name)
    landed = lake.land(
        READINGS.name, read_csv(lake.spark, path, READINGS.schema, SNAPSHOT_CSV)
    )
    rules = {**csv_rules(), **reading_rules()}
    days = drive_days(filter_valid_rows(landed, rules))
    dated = days.withColumn("snapshot_month", month_start(col("snapshot_date")))
    stored = lake.store(READINGS.name, dated, partition_by=["snapshot_month"])
    lake.report("cleaning", removal_summary(landed, rules, stored.count()))
    return stored


def run(input_dir: str, lake: Lake) -> DataFrame:
    """Clean daily readings and publish failure rates and health; return the fleet by month."""
    days = load_days(input_dir, lake)
    published = lake.publish_all(
        {
            "drive_monthly_fleet": (reliability.monthly_fleet(days), ["month_start"]),
            "drive_failure_rate_by_model": (
                reliability.failure_rates_by_model(days),
                ["drive_model"],
            ),
            "drive_failure_rate_by_wear": (
                reliability.failure_rates_by_wear(days),
                ["service_years", "has_reallocated"],
            ),
            "drive_quarterly_failure_trend": (
                reliability.quarterly_trend(days),
                ["drive_model", "quarter_start"],
            ),
            "drive_health_changes": (
                health.sector_growth(days),
                ["serial_number", "snapshot_date"],
            ),
            "drive_temperature_series": (
                health.monthly_temperatures(days),
                ["serial_number", "month_start"],
            ),
        }
    )
    return published["drive_monthly_fleet"]
