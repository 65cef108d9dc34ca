"""Accident queries that run directly on a directory of the four raw accident tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierlake.accidents import analyses, injury_model, links
from tierlake.accidents.cleaning import (
    ACCIDENTS,
    PERSONS,
    SITES,
    TABLES,
    AccidentTables,
    clean_accidents,
    clean_tables,
    fill_site_defaults,
    read_tables,
    deduplicate_table,
)
from tierlake.films.cleaning import MOVIES
from tierlake.operators.profiling import text_profile

FREE_TEXT_COLUMNS = (
    (ACCIDENTS, "commune"),
    (ACCIDENTS, "address"),
    (SITES, "road_name"),
    (MOVIES, "title"),
    (MOVIES, "genres"),
)
# Manually entered placeholders for missing values in the free-text columns.
PLACEHOLDERS = ("-", "n/a", "(none)")


def _read_clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_accidents(ACCIDENTS.read(spark, data_dir))


def _read_accidents_and_persons(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_clean_accidents(spark, data_dir), deduplicate_table(
        PERSONS.read(spark, data_dir), PERSONS
    )


def accident_person_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four tables into one row per road user."""
    facts = links.build_person_facts(clean_tables(read_tables(spark, data_dir)))
    return facts.drop("safety_gear", "impact", "surface", "speed_limit")


def accident_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity across the four tables, without filtering invalid dates."""
    deduped_dfs = (
        deduplicate_table(table.read(spark, data_dir), table) for table in TABLES
    )
    return links.audit_referential_integrity(AccidentTables(*deduped_dfs))


def accident_sites_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sites and fill missing attributes with defaults."""
    return fill_site_defaults(deduplicate_table(SITES.read(spark, data_dir), SITES))


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate injury severity by weather condition."""
    return analyses.severity_by_weather(*_read_accidents_and_persons(spark, data_dir))


def accidents_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by weekday and hour of day."""
    return analyses.by_hour_and_weekday(_read_clean_accidents(spark, data_dir))


def department_accident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by accidents and by fatalities within each year."""
    return analyses.department_ranking(*_read_accidents_and_persons(spark, data_dir))


def accident_yearly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year change in accidents and fatalities per department."""
    return analyses.yearly_evolution(*_read_accidents_and_persons(spark, data_dir))


def road_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road user counts and injury severity by role, sex and age band."""
    return analyses.road_user_profiles(*_read_accidents_and_persons(spark, data_dir))


def accident_four_table_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate severity by light condition, road type and vehicle type."""
    return analyses.four_table_crosstab(clean_tables(read_tables(spark, data_dir)))


def department_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, centroid and bounding box of each department's accidents."""
    return analyses.department_map(_read_clean_accidents(spark, data_dir))


def accident_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and fatalities per 1/8-degree grid cell."""
    return analyses.density_grid(*_read_accidents_and_persons(spark, data_dir))


def injury_severity_model(
    spark: SparkSession, data_dir: str, first_scored_year: int = 2024
) -> DataFrame:
    """Predict each road user's risk of serious injury from ``first_scored_year`` onwards."""
    facts = links.build_person_facts(clean_tables(read_tables(spark, data_dir)))
    return injury_model.score_from_year(facts, first_scored_year)


def text_missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the free-text columns of the raw accident and film tables."""
    profiles = (
        text_profile(table.read(spark, data_dir), column, PLACEHOLDERS).select(
            lit(f"{table.name}.{column}").alias("column_name"), "*"
        )
        for table, column in FREE_TEXT_COLUMNS
    )
    return reduce(DataFrame.unionByName, profiles)
