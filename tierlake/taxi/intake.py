"""Ingest trip files in the publisher's format: one file or directory per month and service."""

import re
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from tierlake.functions.numeric import sum_or_zero
from tierlake.sources.delimited import MALFORMED_LINE, read_csv, filter_well_formed
from tierlake.sources.files import find_input, list_names
from tierlake.sources.layers import Lake
from tierlake.sources.shapes import Renames
from tierlake.sources.tables import read_checked_parquet, create_small_dataframe
from tierlake.taxi.analyses import MONEY_TOTAL_TYPE
from tierlake.taxi.cleaning import OPTIONAL_COLUMNS, TRIPS
from tierlake.taxi.job import store_trips

# Maps source column names to their names in the trips schema.
SOURCE_COLUMN_RENAMES = {
    "tpep_pickup_datetime": "pickup_at",
    "tpep_dropoff_datetime": "dropoff_at",
    "lpep_pickup_datetime": "pickup_at",
    "lpep_dropoff_datetime": "dropoff_at",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

_DELIVERY_KEYS = ["file_month", "service"]
_FILE_NAME_PATTERN = re.compile(
    r"(.*)_tripdata_([0-9]{4}-[0-9]{2})\.(parquet|csv)(?:\.gz)?"
)


def take_in(
    input_dir: str, lake: Lake, renames: Renames = SOURCE_COLUMN_RENAMES
) -> DataFrame:
    """Ingest source files from the ``taxi_trips`` input and publish a summary of each delivery.

    Files must be named like ``yellow_tripdata_2025-01.parquet`` or ``.csv``. An invalid file name
    or a missing required column fails the job before anything is written.
    """
    spark = lake.spark
    trips_dir = find_input(spark, input_dir, TRIPS.name)
    deliveries = {
        f"{trips_dir}/{name}": _parse_file_name(name)
        for name in list_names(spark, trips_dir)
        if _FILE_NAME_PATTERN.fullmatch(name) or not name.startswith(("_", "."))
    }
    dfs = [
        _read_delivery(spark, path, *delivery, renames)
        for path, delivery in deliveries.items()
    ]
    empty_df = create_small_dataframe(
        spark, [], f"{TRIPS.schema}, {MALFORMED_LINE} string"
    )
    raw_trips = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs, empty_df
    )
    trips = store_trips(filter_well_formed(raw_trips), lake)

    manifest = create_small_dataframe(
        spark,
        deliveries.values(),
        "file_month date, service string, file_format string",
    )
    raw_counts = raw_trips.groupBy(*_DELIVERY_KEYS).agg(count("*").alias("raw_rows"))
    valid_stats = trips.groupBy(*_DELIVERY_KEYS).agg(
        count("*").alias("trips"),
        count_distinct("pu_location_id").alias("pickup_zones"),
        count_distinct("do_location_id").alias("dropoff_zones"),
        sum_or_zero("total_amount").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        F.min("pickup_at").alias("first_pickup_at"),
    )
    summary = (
        manifest.join(raw_counts, _DELIVERY_KEYS, "left")
        .join(valid_stats, _DELIVERY_KEYS, "left")
        .fillna(0)
    )
    return lake.publish("taxi_deliveries", summary, _DELIVERY_KEYS, single_file=True)


def _parse_file_name(name: str) -> tuple[date, str, str]:
    """Parse the month, service and format from a file name."""
    if not (match := _FILE_NAME_PATTERN.fullmatch(name)):
        raise ValueError(f"'{name}' is not named like yellow_tripdata_2025-01.parquet")
    service, month, file_format = match.groups()
    return date.fromisoformat(f"{month}-01"), unquote(service), file_format


def _read_delivery(
    spark: SparkSession,
    path: str,
    month: date,
    service: str,
    file_format: str,
    renames: Renames,
) -> DataFrame:
    fields = StructType.fromDDL(TRIPS.schema)
    schema = StructType(
        [field for field in fields if field.name not in _DELIVERY_KEYS]
    ).toDDL()
    reader = read_csv if file_format == "csv" else read_checked_parquet
    trips = reader(spark, path, schema, renames=renames, optional=OPTIONAL_COLUMNS)
    return trips.withColumns({"file_month": lit(month), "service": lit(service)})
