"""Storage layouts for the clean ratings, each verified against the written files."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from tierlake.functions.numeric import sum_or_zero
from tierlake.plans.execution import run_concurrently, timed
from tierlake.plans.inspection import bytes_to_read, estimated_bytes
from tierlake.plans.lineage import materialize
from tierlake.session import task_slots
from tierlake.sources.files import data_bytes
from tierlake.sources.formats import StorageFormat
from tierlake.sources.layers import Lake
from tierlake.sources.tables import create_small_dataframe

TARGET_FILE_BYTES = 256 * 2**20

STORAGE_FORMATS = (
    StorageFormat("parquet", "snappy"),
    StorageFormat("parquet", "gzip"),
    StorageFormat("parquet", "zstd"),
    StorageFormat("orc", "zlib"),
    StorageFormat("csv", "none"),
    StorageFormat("csv", "gzip"),
    StorageFormat("json", "gzip"),
)


def high_votes_in_year(
    ratings: DataFrame, year: int, min_rating: float, lake: Lake
) -> DataFrame:
    """Aggregate one year's votes of at least ``min_rating`` per film from year-partitioned ratings.

    The ``pruning`` report compares the bytes scanned with and without partition pruning.
    """
    filtered = ratings.filter(
        (col("rating_year") == year) & (col("rating") >= min_rating)
    )
    lake.report(
        "pruning",
        {
            "bytes_with_filter": bytes_to_read(filtered),
            "bytes_without_filter": bytes_to_read(ratings),
        },
    )
    return filtered.groupBy("movie_id").agg(
        count("*").alias("high_votes"), avg("rating").alias("mean_rating")
    )


def compare_formats(
    ratings: DataFrame, lake: Lake, formats: Sequence[StorageFormat] = STORAGE_FORMATS
) -> DataFrame:
    """Write a copy per format and codec, and return its control totals, size and read time."""
    spark = lake.spark
    output_dir = f"{lake.root}/formats"
    source = materialize(ratings)
    run_concurrently(
        spark, {fmt: partial(fmt.write, source, output_dir) for fmt in formats}
    )

    def benchmark_format(fmt: StorageFormat) -> tuple:
        control_totals = fmt.read(spark, output_dir, ratings.schema).agg(
            count("*"),
            count_distinct("movie_id"),
            sum_or_zero("rating"),
            F.max("user_id"),
        )
        totals_row, seconds = timed(control_totals.first)
        size_bytes = data_bytes(spark, fmt.path(output_dir))
        return fmt.file_format, fmt.codec, *totals_row, size_bytes, seconds

    return create_small_dataframe(
        spark,
        [benchmark_format(fmt) for fmt in formats],
        "file_format string, codec string, row_count bigint, films bigint, rating_sum double,"
        " max_user_id bigint, size_bytes bigint, read_seconds double",
    )


def store_by_user(
    ratings: DataFrame, lake: Lake, files: int | None = None
) -> DataFrame:
    """Hash-partition the ratings by user into ``files`` files, so each user is in a single file.

    Rows are sorted by user within each file so that Parquet statistics speed up user lookups.
    """
    if files is None:
        num_files_by_size = math.ceil(estimated_bytes(ratings) / TARGET_FILE_BYTES)
        files = max(2, task_slots(lake.spark), num_files_by_size)
    clustered = ratings.repartition(files, "user_id").sortWithinPartitions(
        "user_id", "rated_at"
    )
    return lake.store("ratings_by_user", clustered)


def files_per_user(stored_ratings: DataFrame) -> DataFrame:
    """Count each user's votes and the files containing them, to verify a storage layout."""
    per_file = stored_ratings.groupBy(
        "user_id", col("_metadata.file_name").alias("file_name")
    ).agg(count("*").alias("votes"), F.sum("rating").alias("rating_sum"))
    return per_file.groupBy("user_id").agg(
        F.sum("votes").alias("votes"),
        F.sum("rating_sum").alias("rating_sum"),
        count("*").alias("file_count"),
        F.min("file_name").alias("file_name"),
    )
