"""Measure the I/O saved by partition pruning and predicate pushdown on a stored trips table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tierlake.functions.numeric import sum_or_zero
from tierlake.plans.inspection import collect_with_scan_metrics
from tierlake.sources.layers import Lake
from tierlake.sources.tables import create_small_dataframe
from tierlake.taxi.analyses import MONEY_TOTAL_TYPE


def measure_filter_pushdown(
    trips: DataFrame, lake: Lake, month: date, min_fare: int
) -> DataFrame:
    """Return the trip count, revenue, and rows and bytes scanned for each of four filters.

    The table is partitioned by month and sorted by fare, so the month filter prunes partitions and
    the fare filter skips Parquet pages whose maximum fare is below ``min_fare``.
    """
    table = lake.store("trips_by_fare", trips, ["file_month"], sort_by=["fare_amount"])
    in_month = col("file_month") == month
    is_high = col("fare_amount") >= min_fare
    filters = {
        "none": lit(True),
        "month": in_month,
        "fare": is_high,
        "both": in_month & is_high,
    }
    results = []
    for name, predicate in filters.items():
        totals = table.filter(predicate).agg(count("*"), sum_or_zero("total_amount"))
        [totals_row], rows_read, bytes_read = collect_with_scan_metrics(totals)
        results.append((name, *totals_row, rows_read, bytes_read))
    return create_small_dataframe(
        lake.spark,
        results,
        f"filter_name string, trips bigint, revenue {MONEY_TOTAL_TYPE}, rows_read bigint,"
        " bytes_read bigint",
    )
