"""Property sales ETL job: gzip CSV files to the silver layer to yearly prices without outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, year

from tierlake.functions.numeric import sum_or_zero
from tierlake.plans.execution import run_concurrently
from tierlake.plans.lineage import checkpoint
from tierlake.property_sales import prices
from tierlake.property_sales.parsing import (
    LINES,
    SKIPPED,
    WELL_FORMED,
    line_outcome,
    transfers,
)
from tierlake.sources.delimited import read_lines
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake


def read_files(spark: SparkSession, input_dir: str, crlf: bool = True) -> DataFrame:
    """Read raw lines from all CSV files, compressed or not, in the ``property_lines`` input."""
    return read_lines(spark, find_input(spark, input_dir, LINES.name), crlf)


def store_transfers(lines_df: DataFrame, lake: Lake) -> DataFrame:
    """Parse lines with the declared schema and write to the silver layer, partitioned by year."""
    transfers_df = transfers(lines_df).withColumn("sale_year", year("sale_date"))
    return lake.store("transfers", transfers_df, partition_by=["sale_year"])


def load_transfers(input_dir: str, lake: Lake, crlf: bool = True) -> DataFrame:
    """Load only the transfers from the input files into the silver layer."""
    return store_transfers(read_files(lake.spark, input_dir, crlf), lake)


def quarantine_lines(lines_df: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine each malformed line with its source file, reason and occurrence count.

    The ``lines`` report records the skipped, well-formed and quarantined line counts.
    """
    reason = col("reason")
    occurrences = col("occurrences")
    is_malformed = ~reason.isin(SKIPPED, WELL_FORMED)
    # Null out skipped and well-formed lines so that each task shuffles only two counts for them.
    masked_columns = (
        when(is_malformed, col(name)).alias(name) for name in lines_df.columns
    )
    counts_df = checkpoint(
        lines_df.withColumn("reason", line_outcome())
        .groupBy(*masked_columns, reason)
        .agg(count("*").alias("occurrences"))
    )
    conditions = {
        SKIPPED: reason == SKIPPED,
        WELL_FORMED: reason == WELL_FORMED,
        "quarantined": is_malformed,
    }
    totals = (
        sum_or_zero(when(cond, occurrences)).alias(name)
        for name, cond in conditions.items()
    )
    lake.report("lines", counts_df.agg(*totals).first().asDict())
    return lake.quarantine(LINES.name, counts_df.filter(is_malformed))


def run(input_dir: str, lake: Lake, crlf: bool = True) -> DataFrame:
    """Parse the transfers and publish yearly prices by department and property type."""
    # Gzip is not splittable, so decompress once to Parquet to process large files in parallel.
    lines_df = lake.land(LINES.name, read_files(lake.spark, input_dir, crlf))
    results = run_concurrently(
        lake.spark,
        {
            "malformed": lambda: quarantine_lines(lines_df, lake),
            "transfers": lambda: store_transfers(lines_df, lake),
        },
    )
    yearly_df = prices.yearly_prices(prices.flag_outliers(results["transfers"]))
    return lake.publish("yearly_prices", yearly_df, [*prices.MARKET_KEYS, "sale_year"])
