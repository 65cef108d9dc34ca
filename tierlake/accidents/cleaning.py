"""Schemas, category codes and cleaning rules for the four raw accident tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, when

from tierlake.functions.text import localized_number, trim_to_null
from tierlake.operators.cleaning import Rules, fill_missing, filter_valid_rows
from tierlake.sources.tables import Table

ACCIDENTS = Table(
    "accidents",
    "accident_id bigint, occurred_at timestamp_ntz, department string, commune string,"
    " address string, latitude string, longitude string, light int, weather int",
)
SITES = Table(
    "accident_sites",
    "accident_id bigint, road_type int, road_name string, lanes int, surface int, speed_limit int",
)
VEHICLES = Table(
    "accident_vehicles",
    "vehicle_id bigint, accident_id bigint, vehicle_type int, impact int",
)
PERSONS = Table(
    "accident_persons",
    "person_id bigint, accident_id bigint, vehicle_id bigint, person_role int, severity int,"
    " sex int, birth_year int, safety_gear int",
)
TABLES = (ACCIDENTS, SITES, VEHICLES, PERSONS)

# Columns that identify duplicate rows in each table.
DEDUP_KEYS = {
    ACCIDENTS: ["accident_id"],
    SITES: ["accident_id", "road_type", "road_name", "lanes", "surface", "speed_limit"],
    VEHICLES: ["vehicle_id"],
    PERSONS: ["person_id"],
}

# Codes used in the severity column.
SEVERITIES = {"unharmed": 1, "killed": 2, "hospitalised": 3, "slightly_injured": 4}
NOT_RECORDED = -1

MIN_YEAR = 2005
MAX_YEAR = 2030
MAX_AGE = 110
MAX_SPEED_LIMIT = 130


class AccidentTables(NamedTuple):
    """The four accident DataFrames at a given stage of cleaning."""

    accidents: DataFrame
    sites: DataFrame
    vehicles: DataFrame
    persons: DataFrame


def read_tables(spark: SparkSession, data_dir: str) -> AccidentTables:
    """Read the raw accident tables from a directory of Parquet tables."""
    return AccidentTables(*(table.read(spark, data_dir) for table in TABLES))


def accident_rules() -> Rules:
    """Return rules that reject out-of-range dates, such as the 1970 and 2099 placeholders."""
    start, end = (
        expr(f"TIMESTAMP_NTZ'{year}-01-01'") for year in (MIN_YEAR, MAX_YEAR + 1)
    )
    return {
        "impossible_date": (col("occurred_at") >= start) & (col("occurred_at") < end)
    }


def code(column: str) -> Column:
    """Normalise a coded column, mapping null and non-positive values to -1 (not recorded)."""
    return when(col(column) > 0, col(column)).otherwise(NOT_RECORDED).alias(column)


def validated_age() -> Column:
    """Return a person's age in the accident year, or null if out of range."""
    age = col("accident_year") - col("birth_year").cast("bigint")
    return when(age.between(0, MAX_AGE), age.cast("int"))


def validated_speed_limit() -> Column:
    """Return a site's speed limit, or null if out of range."""
    return when(col("speed_limit").between(1, MAX_SPEED_LIMIT), col("speed_limit"))


def deduplicate_table(raw_df: DataFrame, table: Table) -> DataFrame:
    """Drop duplicate rows using the table's deduplication keys."""
    return raw_df.dropDuplicates(DEDUP_KEYS[table])


def clean_accidents(raw_df: DataFrame) -> DataFrame:
    """Drop invalid dates and duplicates, add the year, parse coordinates and normalise codes.

    Both coordinates become null if either is invalid or the pair is the placeholder (0, 0).
    """
    latitude = col("latitude")
    longitude = col("longitude")
    is_in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    has_valid_coords = is_in_range & ((latitude != 0) | (longitude != 0))
    parsed_coords = {
        "latitude": localized_number(latitude),
        "longitude": localized_number(longitude),
    }
    return (
        deduplicate_table(filter_valid_rows(raw_df, accident_rules()), ACCIDENTS)
        .withColumns(parsed_coords)
        .select(
            "accident_id",
            "occurred_at",
            F.year("occurred_at").alias("accident_year"),
            "department",
            "commune",
            "address",
            when(has_valid_coords, latitude).alias("latitude"),
            when(has_valid_coords, longitude).alias("longitude"),
            code("light"),
            code("weather"),
        )
    )


def clean_tables(raw_tables: AccidentTables) -> AccidentTables:
    """Clean the accidents table and deduplicate the three child tables.

    Orphan rows are kept at this stage because each analysis drops them in its own join.
    """
    return AccidentTables(
        clean_accidents(raw_tables.accidents),
        deduplicate_table(raw_tables.sites, SITES),
        deduplicate_table(raw_tables.vehicles, VEHICLES),
        deduplicate_table(raw_tables.persons, PERSONS),
    )


def fill_site_defaults(sites: DataFrame) -> DataFrame:
    """Fill missing site attributes with defaults and count the filled fields per row."""
    code_fill_specs = {
        name: (nullif(code(name), lit(NOT_RECORDED)), NOT_RECORDED)
        for name in ("road_type", "lanes", "surface")
    }
    return fill_missing(
        sites,
        {
            "road_name": (trim_to_null(col("road_name"), ["-", "n/a"]), "unknown"),
            "speed_limit": (validated_speed_limit(), NOT_RECORDED),
            **code_fill_specs,
        },
    )
