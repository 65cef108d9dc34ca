"""Raw taxi table schemas and trip validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tierlake.functions.times import month_start, seconds_between
from tierlake.operators.cleaning import (
    Rules,
    violates_rule,
    passes_rules,
    filter_valid_rows,
)
from tierlake.sources.tables import Table

TRIPS = Table(
    "taxi_trips",
    "file_month date, service string, pickup_at timestamp_ntz, dropoff_at timestamp_ntz,"
    " passenger_count int, trip_distance double, pu_location_id bigint, do_location_id bigint,"
    " payment_type int, fare_amount decimal(10,2), tip_amount decimal(10,2),"
    " total_amount decimal(10,2), cbd_congestion_fee decimal(10,2)",
)
ZONES = Table("taxi_zones", "location_id bigint, borough string, zone_name string")

# Columns missing from older files.
OPTIONAL_COLUMNS = ("cbd_congestion_fee",)

MAX_TRIP_MILES = 500

# Trips have no primary key. These columns identify a trip well enough to look it up.
TRIP_DETAIL_COLUMNS = (
    "pickup_at",
    "dropoff_at",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "fare_amount",
)


def trip_rules() -> Rules:
    """Return rules requiring a positive duration, a plausible distance and no refund amounts."""
    fare, tip, total = map(col, ("fare_amount", "tip_amount", "total_amount"))
    return {
        "bad_times": col("dropoff_at") > col("pickup_at"),
        "bad_distance": col("trip_distance").between(0, MAX_TRIP_MILES),
        "bad_amounts": (fare >= 0) & (tip >= 0) & (total >= 0),
    }


def clean_trips(raw_trips: DataFrame) -> DataFrame:
    """Filter out invalid trips and deduplicate on all columns."""
    return filter_valid_rows(raw_trips, trip_rules()).distinct()


def duration_seconds() -> Column:
    """Return the wall-clock time from pickup to drop-off in seconds."""
    return seconds_between(col("pickup_at"), col("dropoff_at"))


def pickup_month() -> Column:
    """Return the month of the pickup time, regardless of the source file's month."""
    return month_start(col("pickup_at")).alias("pickup_month")


def rule_audit(raw_trips: DataFrame) -> DataFrame:
    """Count duplicate rows and distinct trips violating each rule, per monthly file.

    A trip can violate several rules. A pickup outside the file's month is only a warning.
    """
    rules = trip_rules()
    raw_count = F.sum("count")
    valid_count = count_if(passes_rules(rules))
    distinct_trips = raw_trips.groupBy(*raw_trips.columns).count()
    return distinct_trips.groupBy("file_month", "service").agg(
        raw_count.alias("raw_rows"),
        (raw_count - count("*")).alias("duplicate_rows"),
        *(
            count_if(violates_rule(rule)).alias(rule_name)
            for rule_name, rule in rules.items()
        ),
        valid_count.alias("valid_trips"),
        count_if(pickup_month() != month_start(col("file_month"))).alias(
            "outside_month"
        ),
        (100 * (raw_count - valid_count) / raw_count).alias("removed_pct"),
    )


def file_totals(raw_trips: DataFrame) -> DataFrame:
    """Compute row counts, amount totals and non-null congestion fee counts per monthly file.

    The fee column exists only in newer files, so these control totals verify that reading old and
    new schemas together drops neither rows nor the column.
    """
    return raw_trips.groupBy("file_month", "service").agg(
        count("*").alias("row_count"),
        count("cbd_congestion_fee").alias("rows_with_fee"),
        F.sum("cbd_congestion_fee").alias("fee_total"),
        F.sum("total_amount").alias("amount_total"),
    )
