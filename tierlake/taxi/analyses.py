"""Revenue, tip, duration and route analyses of valid trips.

Trips are aggregated before joining to zones, so high-volume zones do not skew the joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    hour,
    lit,
    nullif,
    unix_date,
    zeroifnull,
)

from tierlake.functions.numeric import safe_ratio
from tierlake.functions.periods import lag_by_period, running_total
from tierlake.functions.times import iso_weekday, month_start
from tierlake.operators.ranking import top_n, top_n_per_group
from tierlake.taxi.cleaning import duration_seconds, pickup_month

MONEY_TOTAL_TYPE = "decimal(20,2)"


def revenue_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the trip count, revenue and mean total amount per hour of the day."""
    hourly = trips.groupBy(hour("pickup_at").alias("hour_of_day")).agg(
        *_trips_and_revenue()
    )
    return hourly.withColumn("mean_total", safe_ratio(col("revenue"), col("trips")))


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Compute the trip count and the mean and maximum duration per ISO weekday."""
    minutes = duration_seconds() / 60
    return trips.groupBy(iso_weekday(col("pickup_at")).alias("iso_weekday")).agg(
        count("*").alias("trips"),
        avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def tip_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean tip and the ratio of total tips to total fares per pickup zone."""
    per_zone = (
        trips.dropna(subset="pu_location_id")
        .groupBy("pu_location_id")
        .agg(
            count("*").alias("trips"),
            safe_ratio(F.sum("tip_amount"), count("*")).alias("mean_tip"),
            safe_ratio(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
        )
    )
    return _with_pickup_zone(per_zone, zones).select(
        "pu_location_id", "zone_name", "borough", "trips", "mean_tip", "tip_rate"
    )


def top_routes(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` routes by trip count, with pickup and drop-off zone names."""
    route_keys = ["pu_location_id", "do_location_id"]
    routes = (
        trips.dropna(subset=route_keys).groupBy(*route_keys).agg(*_trips_and_revenue())
    )
    zone_names = zones.select("location_id", "zone_name")
    return (
        top_n(routes, [desc("trips"), *route_keys], n, "route_rank")
        .join(
            zone_names.toDF("pu_location_id", "pickup_zone"), "pu_location_id", "left"
        )
        .join(
            zone_names.toDF("do_location_id", "dropoff_zone"), "do_location_id", "left"
        )
        .select(
            "route_rank", *route_keys, "pickup_zone", "dropoff_zone", "trips", "revenue"
        )
    )


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` pickup zones by revenue per borough and month, with revenue shares."""
    group_keys = ["pickup_month", "borough"]
    per_zone = trips.groupBy(pickup_month(), "pu_location_id").agg(
        *_trips_and_revenue()
    )
    share = safe_ratio(
        col("revenue"), F.sum("revenue").over(Window.partitionBy(*group_keys))
    )
    zone_shares = (
        _with_pickup_zone(per_zone, zones)
        .dropna(subset="borough")
        .withColumn("revenue_share", share)
    )
    order_by = [desc("revenue"), "pu_location_id"]
    return top_n_per_group(zone_shares, group_keys, order_by, n, "zone_rank").select(
        *group_keys,
        "zone_rank",
        "pu_location_id",
        "zone_name",
        "revenue",
        "revenue_share"
    )


def zone_daily_change(trips: DataFrame) -> DataFrame:
    """Compute daily revenue, day-over-day change and month-to-date revenue per pickup zone."""
    day = col("pickup_date")
    daily = (
        trips.dropna(subset="pu_location_id")
        .groupBy("pu_location_id", col("pickup_at").cast("date").alias("pickup_date"))
        .agg(*_trips_and_revenue())
    )
    prev_revenue = lag_by_period("revenue", ["pu_location_id"], unix_date(day))
    month_to_date = running_total("revenue", ["pu_location_id", month_start(day)], day)
    return daily.withColumns(
        {
            "revenue_change": (col("revenue") - zeroifnull(prev_revenue)).cast(
                MONEY_TOTAL_TYPE
            ),
            "month_to_date": month_to_date.cast(MONEY_TOTAL_TYPE),
        }
    )


def borough_totals(trips: DataFrame, zones: DataFrame, period: Column) -> DataFrame:
    """Aggregate trips, revenue and tips by ``period`` and pickup borough.

    ``period`` must be a named column. Null or empty boroughs are reported as "unknown".
    """
    per_zone = trips.groupBy(period, "pu_location_id").agg(
        *_trips_and_revenue(), F.sum("tip_amount").alias("tips")
    )
    borough = coalesce(nullif("borough", lit("")), lit("unknown")).alias("borough")
    return (
        _with_pickup_zone(per_zone, zones)
        .groupBy(per_zone.columns[0], borough)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            F.sum("tips").cast(MONEY_TOTAL_TYPE).alias("tips"),
        )
    )


def _trips_and_revenue() -> list[Column]:
    return [count("*").alias("trips"), F.sum("total_amount").alias("revenue")]


def _with_pickup_zone(per_zone: DataFrame, zones: DataFrame) -> DataFrame:
    pickup_zones = zones.withColumnRenamed("location_id", "pu_location_id")
    return per_zone.join(pickup_zones, "pu_location_id", "left")
