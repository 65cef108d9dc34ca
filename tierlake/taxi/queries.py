"""Taxi queries that run directly on a directory of raw ``taxi_trips`` and ``taxi_zones`` data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.lineage import materialize
from tierlake.sources.layers import Lake
from tierlake.taxi import analyses, fares, pushdown, speed
from tierlake.taxi.cleaning import (
    TRIP_DETAIL_COLUMNS,
    TRIPS,
    ZONES,
    rule_audit,
    clean_trips,
)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(TRIPS.read(spark, data_dir))


def taxi_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that violate each data quality rule, per monthly file."""
    return rule_audit(TRIPS.read(spark, data_dir))


def taxi_revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of day."""
    return analyses.revenue_by_hour(_trips(spark, data_dir))


def taxi_tip_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip and tip rate for each pickup zone."""
    return analyses.tip_by_zone(_trips(spark, data_dir), ZONES.read(spark, data_dir))


def taxi_duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip duration statistics by day of week."""
    return analyses.duration_by_weekday(_trips(spark, data_dir))


def taxi_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone-to-zone routes by trip count."""
    return analyses.top_routes(_trips(spark, data_dir), ZONES.read(spark, data_dir))


def taxi_top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by revenue for each borough and month."""
    return analyses.top_zones_per_borough(
        _trips(spark, data_dir), ZONES.read(spark, data_dir)
    )


def taxi_zone_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily revenue, day-over-day change and month-to-date total."""
    return analyses.zone_daily_change(_trips(spark, data_dir))


def taxi_fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier among trips of similar distance."""
    return fares.find_fare_anomalies(
        materialize(_trips(spark, data_dir).select(*TRIP_DETAIL_COLUMNS))
    )


def taxi_fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quartiles and the 99th percentile per pickup zone."""
    return fares.approx_fare_quantiles(_trips(spark, data_dir))


def taxi_fare_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 5, 1)
) -> DataFrame:
    """Train on trips before ``cutoff_date`` and predict fares for trips on or after it."""
    return fares.predict_fares(_trips(spark, data_dir), cutoff_date)


def taxi_speed_three_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed by hour with a built-in expression, a Python UDF and a pandas UDF."""
    return speed.compare_variants(_trips(spark, data_dir), Lake.scratch(spark))


def taxi_pushdown_report(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2025, 3, 1),
    min_fare: int = 100,
) -> DataFrame:
    """Report the rows and bytes scanned from a stored table with month and fare filters."""
    return pushdown.measure_filter_pushdown(
        _trips(spark, data_dir), Lake.scratch(spark), month, min_fare
    )
