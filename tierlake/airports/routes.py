"""Clean and enrich flight routes, and aggregate them by airline and by airport."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    posexplode,
    radians,
    sin,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tierlake.operators.cleaning import Rules, filter_valid_rows
from tierlake.operators.joins import join_dimension
from tierlake.sources.tables import Table

AIRPORTS = Table(
    "airports",
    "airport_id bigint, airport_name string, country string, latitude double, longitude double",
)
AIRLINES = Table("airlines", "airline_id bigint, airline_name string")

EARTH_RADIUS_KM = 6_371
ENDPOINT_COLUMNS = ("source_airport_id", "dest_airport_id")


def route_rules() -> Rules:
    """Return rules that require a route to connect two different airports."""
    return {"no_two_airports": col("source_airport_id") != col("dest_airport_id")}


def clean_routes(raw_df: DataFrame) -> DataFrame:
    """Return the distinct valid routes per airline; ``airline_id`` may be null."""
    return (
        filter_valid_rows(raw_df, route_rules())
        .select("airline_id", *ENDPOINT_COLUMNS)
        .distinct()
    )


def clean_airports(raw_df: DataFrame) -> DataFrame:
    """Drop null and duplicate IDs, and set empty strings and invalid positions to null."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    is_placeholder = (latitude == 0) & (longitude == 0)
    position = when(is_in_range & ~is_placeholder, struct(latitude, longitude))
    deduped_df = raw_df.dropna(subset="airport_id").dropDuplicates(["airport_id"])
    return deduped_df.select(
        "airport_id",
        _empty_to_null("airport_name"),
        _empty_to_null("country"),
        position.alias("position"),
    )


def clean_airlines(raw_df: DataFrame) -> DataFrame:
    """Drop null and duplicate IDs, and set empty airline names to null."""
    deduped_df = raw_df.dropna(subset="airline_id").dropDuplicates(["airline_id"])
    return deduped_df.select("airline_id", _empty_to_null("airline_name"))


def build_route_facts(
    routes: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Enrich routes that have an airline ID with names, countries and great-circle distance."""
    routes_with_airline = join_dimension(
        routes.dropna(subset="airline_id"), airlines, ["airline_id"]
    )
    return _join_endpoint_airports(routes_with_airline, airports).select(
        "airline_id",
        *ENDPOINT_COLUMNS,
        "airline_name",
        col("source.airport_name").alias("source_name"),
        col("source.country").alias("source_country"),
        col("dest.airport_name").alias("dest_name"),
        col("dest.country").alias("dest_country"),
        _haversine_km().alias("distance_km"),
        (col("source.country") != col("dest.country")).alias("is_international"),
    )


def airline_profiles(
    routes: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Summarise each airline's total and exclusive routes, coverage and busiest airport."""
    routes = routes.dropna(subset="airline_id")
    departures = col("departures")
    exclusive_counts = (
        routes.groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("airlines"), F.min("airline_id").alias("airline_id"))
        .filter("airlines = 1")
        .groupBy("airline_id")
        .agg(count("*").alias("exclusive_routes"))
    )
    departure_counts = (
        routes.select(
            "airline_id",
            posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "airport_id"),
        )
        .groupBy("airline_id", "airport_id")
        .agg(count_if(col("end") == 0).alias("departures"))
    )
    network_stats = (
        join_dimension(departure_counts, airports, ["airport_id"])
        .groupBy("airline_id")
        .agg(
            F.sum(departures).alias("routes"),
            count("*").alias("airports"),
            count_distinct("country").alias("countries"),
            F.min(struct(-departures, "airport_id", "airport_name")).alias("hub"),
            (F.max(departures) / F.sum(departures)).alias("hub_share"),
        )
    )
    profiles = network_stats.join(exclusive_counts, "airline_id", "left").join(
        airlines, "airline_id", "left"
    )
    return profiles.select(
        "airline_id",
        "airline_name",
        "routes",
        zeroifnull("exclusive_routes").alias("exclusive_routes"),
        "airports",
        "countries",
        col("hub.airport_id").alias("hub_id"),
        col("hub.airport_name").alias("hub_name"),
        "hub_share",
    )


def departure_profiles(
    routes: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return each source airport's longest leg and the airline with the most outbound routes."""
    airport_key = col("source_airport_id").alias("airport_id")
    legs = _join_endpoint_airports(
        routes.select(*ENDPOINT_COLUMNS).distinct(), airports
    )
    longest_legs = legs.groupBy(airport_key).agg(
        F.max(_haversine_km()).alias("longest_leg_km")
    )
    main_airline_id = F.min(struct(-col("count"), "airline_id"))["airline_id"].alias(
        "airline_id"
    )
    departure_counts = (
        routes.dropna(subset="airline_id").groupBy(airport_key, "airline_id").count()
    )
    main_airlines = join_dimension(
        departure_counts.groupBy("airport_id").agg(main_airline_id),
        airlines,
        ["airline_id"],
    )
    main_airlines = main_airlines.withColumnsRenamed(
        {name: f"main_{name}" for name in airlines.columns}
    )
    return longest_legs.join(main_airlines, "airport_id", "left")


def _empty_to_null(column: str) -> Column:
    return nullif(col(column), lit("")).alias(column)


def _join_endpoint_airports(routes: DataFrame, airports: DataFrame) -> DataFrame:
    for endpoint in ("source", "dest"):
        airport_dim = airports.select("airport_id", struct("*")).toDF(
            f"{endpoint}_airport_id", endpoint
        )
        routes = join_dimension(routes, airport_dim, [f"{endpoint}_airport_id"])
    return routes


def _haversine_km() -> Column:
    """Return the haversine distance in km, accurate for short legs and across the antimeridian."""
    source = col("source.position")
    dest = col("dest.position")
    dlat, dlon = (
        radians(dest[axis] - source[axis]) for axis in ("latitude", "longitude")
    )
    cos_lat_product = cos(radians(source["latitude"])) * cos(radians(dest["latitude"]))
    haversine = sin(dlat / 2) ** 2 + cos_lat_product * sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
