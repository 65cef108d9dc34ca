"""Accident analyses by time, location, road user and injury severity.

All analyses expect cleaned accidents and deduplicated persons. Where possible, persons are
pre-aggregated per accident so that accidents involving many people do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    hour,
    lit,
    sequence,
)

from tierlake.accidents.cleaning import (
    NOT_RECORDED,
    SEVERITIES,
    AccidentTables,
    validated_age,
    code,
)
from tierlake.accidents.links import build_person_facts
from tierlake.functions.numeric import category_counts, safe_ratio, sum_or_zero
from tierlake.functions.periods import lag_by_period
from tierlake.functions.times import iso_weekday
from tierlake.operators.joins import join_dimension
from tierlake.operators.ranking import rank_by_largest


def severity_by_weather(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Count persons by severity per weather condition, with the share killed or hospitalised."""
    severity_counts = persons.groupBy("accident_id").agg(*_severity_counts())
    sum_exprs = [
        F.sum(name).alias(name)
        for name in severity_counts.columns
        if name != "accident_id"
    ]
    return (
        accidents.join(severity_counts, "accident_id")
        .groupBy("weather")
        .agg(count("*").alias("accidents"), *sum_exprs)
        .withColumn("serious_share", _serious_injury_share())
    )


def by_hour_and_weekday(accidents: DataFrame) -> DataFrame:
    """Return the count and share of accidents for each ISO weekday and hour of day."""
    counts = accidents.groupBy(
        iso_weekday(col("occurred_at")).alias("iso_weekday"),
        hour("occurred_at").alias("hour_of_day"),
    ).agg(count("*").alias("accidents"))
    total = counts.agg(F.sum("accidents")).scalar()
    return counts.withColumn("accident_share", col("accidents") / total)


def department_ranking(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Rank departments within each year by accident count and by death count."""
    ranks = {
        "accident_rank": rank_by_largest("accidents", ["accident_year"]),
        "killed_rank": rank_by_largest("killed", ["accident_year"]),
    }
    return _aggregate_yearly_totals(accidents, persons).withColumns(ranks)


def yearly_evolution(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute year-over-year changes in accidents and deaths per department.

    Years with no accidents are filled with 0.
    """
    yearly_totals = _aggregate_yearly_totals(accidents, persons)
    all_years = yearly_totals.agg(
        sequence(F.min("accident_year"), F.max("accident_year"))
    ).scalar()
    missing_years = (
        yearly_totals.groupBy("department")
        .agg(collect_set("accident_year").alias("years"))
        .withColumn("years", array_except(all_years, "years"))
        .select("department", explode("years").alias("accident_year"))
    )
    filled_totals = missing_years.unionByName(
        yearly_totals, allowMissingColumns=True
    ).fillna(0)

    def lag_one_year(column: str) -> Column:
        return lag_by_period(column, ["department"], col("accident_year"))

    accidents_change = col("accidents") - lag_one_year("accidents")
    return filled_totals.withColumns(
        {
            "accidents_change": accidents_change,
            "killed_change": col("killed") - lag_one_year("killed"),
            "accidents_change_pct": safe_ratio(
                100 * accidents_change, lag_one_year("accidents")
            ),
        }
    )


def road_user_profiles(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Count persons, deaths and hospitalisations by role, sex and ten-year age band."""
    accident_years = accidents.select("accident_id", "accident_year")
    age_band = coalesce(
        validated_age() - validated_age() % 10, lit(NOT_RECORDED)
    ).alias("age_band")
    return (
        join_dimension(persons, accident_years, ["accident_id"], "inner")
        .groupBy(code("person_role"), code("sex"), age_band)
        .agg(*_severity_counts())
        .withColumn("serious_share", _serious_injury_share())
        .drop("unharmed", "slightly_injured", "unknown_severity")
    )


def four_table_crosstab(tables: AccidentTables) -> DataFrame:
    """Count persons by severity for each light condition, road type and vehicle type."""
    grouped = build_person_facts(tables).groupBy("light", "road_type", "vehicle_type")
    return grouped.agg(*_severity_counts())


def department_map(accidents: DataFrame) -> DataFrame:
    """Count accidents per department, with the centroid and bounding box of geolocated ones."""
    return (
        _filter_known_department(accidents)
        .groupBy("department")
        .agg(
            count("*").alias("accidents"),
            count("latitude").alias("located"),
            avg("latitude").alias("mean_latitude"),
            avg("longitude").alias("mean_longitude"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
        )
    )


def density_grid(
    accidents: DataFrame, persons: DataFrame, cells_per_degree: int = 8
) -> DataFrame:
    """Count accidents and deaths per heat map grid cell, keyed by its south-west corner."""

    def floor_to_grid(column: str) -> Column:
        return floor(col(column) * cells_per_degree) / cells_per_degree

    geolocated = accidents.filter(col("latitude").isNotNull())
    cell_keys = (
        floor_to_grid("latitude").alias("south_latitude"),
        floor_to_grid("longitude").alias("west_longitude"),
    )
    return _count_accidents_and_deaths(geolocated, persons, *cell_keys)


def _severity_counts() -> list[Column]:
    is_known_severity = col("severity").isin(*SEVERITIES.values())
    return [
        count("*").alias("persons"),
        *category_counts(col("severity"), SEVERITIES),
        (count("*") - count_if(is_known_severity)).alias("unknown_severity"),
    ]


def _serious_injury_share() -> Column:
    serious_count = col("killed") + col("hospitalised")
    return safe_ratio(serious_count, col("persons") - col("unknown_severity"))


def _filter_known_department(accidents: DataFrame) -> DataFrame:
    return accidents.filter(col("department").isNotNull())


def _aggregate_yearly_totals(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    return _count_accidents_and_deaths(
        _filter_known_department(accidents), persons, "accident_year", "department"
    )


def _count_accidents_and_deaths(
    accidents: DataFrame, persons: DataFrame, *group_cols: Column | str
) -> DataFrame:
    deaths = (
        persons.filter(col("severity") == SEVERITIES["killed"])
        .groupBy("accident_id")
        .count()
    )
    return (
        accidents.join(deaths, "accident_id", "left")
        .groupBy(*group_cols)
        .agg(count("*").alias("accidents"), sum_or_zero("count").alias("killed"))
    )
