"""Accident ETL job: load four related CSV inputs into silver and publish five analyses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierlake.accidents import analyses
from tierlake.accidents.cleaning import (
    ACCIDENTS,
    DEDUP_KEYS,
    SEVERITIES,
    TABLES,
    AccidentTables,
    accident_rules,
    clean_accidents,
    deduplicate_table,
)
from tierlake.operators.cleaning import cleaning_audit, removal_summary
from tierlake.operators.joins import join_dimension, union_and_sum
from tierlake.plans.execution import run_concurrently
from tierlake.sources.delimited import (
    CsvDialect,
    csv_rules,
    read_csv,
    filter_well_formed,
)
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake
from tierlake.sources.tables import Table


def get_csv_dialect(table: Table) -> CsvDialect:
    """Return a semicolon-delimited Latin-1 dialect, multiline only for tables with strings."""
    return CsvDialect(
        separator=";", encoding="ISO-8859-1", multiline="string" in table.schema
    )


def read_records(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the CSV input named after ``table``."""
    path = find_input(spark, input_dir, table.name)
    return read_csv(spark, path, table.schema, get_csv_dialect(table))


def store_accidents(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Clean raw accidents and write them to the silver layer, partitioned by year."""
    return lake.store(
        ACCIDENTS.name, clean_accidents(raw_df), partition_by=["accident_year"]
    )


def load_accidents(input_dir: str, lake: Lake) -> DataFrame:
    """Load only the accidents from CSV into the silver layer."""
    return store_accidents(
        filter_well_formed(read_records(lake.spark, input_dir, ACCIDENTS)), lake
    )


def load_tables(input_dir: str, lake: Lake) -> AccidentTables:
    """Load all four inputs into the silver layer, each partitioned by accident year.

    The ``cleaning`` report records the number of dropped rows by table and reason.
    """
    spark = lake.spark
    raw_dfs = {table: read_records(spark, input_dir, table) for table in TABLES}
    landed_dfs = run_concurrently(
        spark, {t: partial(lake.land, t.name, raw_dfs[t]) for t in TABLES}
    )
    accidents = store_accidents(filter_well_formed(landed_dfs[ACCIDENTS]), lake)
    year_lookup = accidents.select("accident_id", "accident_year")

    def audit_accidents() -> tuple[DataFrame, dict]:
        rules = {**csv_rules(), **accident_rules()}
        return accidents, removal_summary(
            landed_dfs[ACCIDENTS], rules, accidents.count()
        )

    def store_child_table(table: Table) -> tuple[DataFrame, dict]:
        deduped_df = deduplicate_table(filter_well_formed(landed_dfs[table]), table)
        with_year_df = join_dimension(deduped_df, year_lookup, ["accident_id"], "inner")
        silver_df = lake.store(table.name, with_year_df, partition_by=["accident_year"])
        audit = cleaning_audit(
            landed_dfs[table], csv_rules(), DEDUP_KEYS[table]
        ).first()
        clean_row_count = silver_df.count()
        return silver_df, {
            **{
                name: audit[name]
                for name in ("raw_rows", "malformed", "duplicate_rows")
            },
            "without_accident": audit["clean_rows"] - clean_row_count,
            "clean_rows": clean_row_count,
        }

    child_tasks = {
        table.name: partial(store_child_table, table)
        for table in TABLES
        if table != ACCIDENTS
    }
    results = run_concurrently(spark, {ACCIDENTS.name: audit_accidents, **child_tasks})
    lake.report("cleaning", {name: summary for name, (_, summary) in results.items()})
    return AccidentTables(*(silver_df for silver_df, _ in results.values()))


def control_totals(tables: AccidentTables) -> DataFrame:
    """Return yearly row counts per table and fatality counts, to reconcile with the source."""
    killed = (col("severity") == SEVERITIES["killed"]).cast("int").alias("killed")
    indicator_dfs = [
        tables.accidents.select("accident_year", lit(1).alias("accidents")),
        tables.sites.select("accident_year", lit(1).alias("sites")),
        tables.vehicles.select("accident_year", lit(1).alias("vehicles")),
        tables.persons.select("accident_year", lit(1).alias("persons"), killed),
    ]
    return union_and_sum(["accident_year"], *indicator_dfs)


def run(input_dir: str, lake: Lake) -> DataFrame:
    """Clean the four accident inputs, publish five analyses and return the control totals."""
    silver_tables = load_tables(input_dir, lake)
    accidents = silver_tables.accidents
    tables = AccidentTables(
        accidents, *(df.drop("accident_year") for df in silver_tables[1:])
    )
    persons = tables.persons
    published_dfs = lake.publish_all(
        {
            "severity_by_weather": (
                analyses.severity_by_weather(accidents, persons),
                ["weather"],
            ),
            "accidents_by_hour_weekday": (
                analyses.by_hour_and_weekday(accidents),
                ["iso_weekday", "hour_of_day"],
            ),
            "department_accident_ranking": (
                analyses.department_ranking(accidents, persons),
                ["accident_year", "accident_rank", "department"],
            ),
            "road_user_profiles": (
                analyses.road_user_profiles(accidents, persons),
                ["person_role", "sex", "age_band"],
            ),
            "accident_four_table_crosstab": (
                analyses.four_table_crosstab(tables),
                ["light", "road_type", "vehicle_type"],
            ),
            "control_totals": (control_totals(silver_tables), ["accident_year"]),
        },
        single_file=True,
    )
    return published_dfs["control_totals"]
