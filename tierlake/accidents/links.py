"""Joins and referential integrity checks across the four accident tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tierlake.accidents.cleaning import (
    NOT_RECORDED,
    AccidentTables,
    validated_age,
    code,
    validated_speed_limit,
)
from tierlake.functions.numeric import sum_or_zero
from tierlake.operators.joins import join_dimension, union_and_sum


def build_person_facts(tables: AccidentTables) -> DataFrame:
    """Build one row per person in a valid accident, with vehicle, road and accident attributes.

    Junctions have several sites, so sites are first aggregated per accident to avoid join fan-out.
    The lowest road type code is used, as it denotes the most important road.
    """
    road_attrs = tables.sites.groupBy("accident_id").agg(
        F.min(when(col("road_type") > 0, col("road_type"))).alias("road_type"),
        F.max("surface").alias("surface"),
        F.max(validated_speed_limit()).alias("speed_limit"),
    )
    accident_dim = tables.accidents.select(
        "accident_id", "occurred_at", "accident_year", "department", "weather", "light"
    ).join(road_attrs, "accident_id", "left")

    persons_with_vehicle = join_dimension(
        tables.persons, tables.vehicles, ["accident_id", "vehicle_id"]
    )
    facts = join_dimension(
        persons_with_vehicle,
        accident_dim,
        ["accident_id"],
        "inner",
        sized_like=tables.accidents,
    )
    return facts.select(
        "person_id",
        "accident_id",
        "occurred_at",
        "department",
        "weather",
        "light",
        code("road_type"),
        coalesce("vehicle_type", lit(NOT_RECORDED)).alias("vehicle_type"),
        *map(code, ("person_role", "severity", "sex")),
        validated_age().alias("age"),
        *map(code, ("safety_gear", "impact", "surface", "speed_limit")),
    )


def audit_referential_integrity(deduped_tables: AccidentTables) -> DataFrame:
    """Return checked and failed row counts for each of eight referential integrity checks.

    To avoid a join per check, rows from all four tables are counted per vehicle and then per
    accident, and every check is derived from those counts.
    """
    n_accidents, n_sites, n_vehicles, n_persons = map(
        col, ("accident", "site", "vehicle", "person")
    )
    vehicle_key = ["accident_id", "vehicle_id"]
    counts_by_vehicle = union_and_sum(
        vehicle_key,
        deduped_tables.vehicles.select(*vehicle_key, lit(1).alias("vehicle")),
        deduped_tables.persons.select(*vehicle_key, lit(1).alias("person")),
    )
    counts_by_accident = union_and_sum(
        ["accident_id"],
        deduped_tables.accidents.select("accident_id", lit(1).alias("accident")),
        deduped_tables.sites.select("accident_id", lit(1).alias("site")),
        counts_by_vehicle.drop("vehicle_id").withColumn(
            "unseated", when(n_vehicles == 0, n_persons)
        ),
    )
    checks = {
        "site_without_accident": (n_sites, when(n_accidents == 0, n_sites)),
        "vehicle_without_accident": (n_vehicles, when(n_accidents == 0, n_vehicles)),
        "person_without_accident": (n_persons, when(n_accidents == 0, n_persons)),
        "person_without_vehicle": (n_persons, col("unseated")),
        "accident_without_site": (n_accidents, when(n_sites == 0, n_accidents)),
        "accident_without_vehicle": (n_accidents, when(n_vehicles == 0, n_accidents)),
        "accident_without_person": (n_accidents, when(n_persons == 0, n_accidents)),
        "accident_with_several_sites": (n_accidents, when(n_sites > 1, n_accidents)),
    }
    results = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(checked).alias("checked_rows"),
            sum_or_zero(failed).alias("failed_rows"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return counts_by_accident.agg(array(*results).alias("outcomes")).select(
        inline("outcomes")
    )
