"""Store each row of a stream exactly once, no matter how late its duplicates arrive."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, when
from pyspark.sql.types import StructType

from tierlake.operators.skew import assign_salt
from tierlake.plans.inspection import fits_broadcast
from tierlake.session import shuffle_partitions
from tierlake.sources.files import exists

_UNDATED_PERIOD = -1
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Archive:
    """An append-only Parquet table that also serves as a stream's deduplication state.

    ``dropDuplicates`` needs either a watermark, which drops late rows, or unbounded state. Instead,
    the archive is partitioned by ``period``, an hour or day index shared by all duplicates of a
    row, and each batch is deduplicated against only the periods it contains. Each batch writes its
    own partitions, so a replay overwrites the previous attempt. ``identity`` lists the
    deduplication key columns, compared with null-safe equality, and defaults to all columns.
    """

    spark: SparkSession
    path: str
    schema: str
    period: Column
    identity: Sequence[str] = ()

    def read(self, *partition_columns: str) -> DataFrame:
        """Read all archived rows, optionally including ``period`` or ``batch_id``."""
        return self._scan([self.path]).select(*self._columns(), *partition_columns)

    def append_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return rows not seen in earlier batches. ``df`` must have no duplicates."""
        batch = df.withColumn(
            "period", coalesce(self.period, lit(_UNDATED_PERIOD))
        ).persist()
        try:
            row_counts = dict(batch.groupBy("period").count().collect())
            partition_paths = [f"{self.path}/period={period}" for period in row_counts]
            if not partition_paths:
                return self._scan([]).select(*self._columns())
            seen = self._scan(partition_paths).filter(col("batch_id") < batch_id)
            (
                _repartition_for_write(self._unseen(batch, seen), row_counts)
                .withColumn("batch_id", lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("period", "batch_id")
                .parquet(self.path)
            )
        finally:
            batch.unpersist()
        appended = self._scan(
            [f"{path}/batch_id={batch_id}" for path in partition_paths]
        )
        return appended.select(*self._columns())

    def _unseen(self, batch: DataFrame, seen: DataFrame) -> DataFrame:
        keys = self.identity or self._columns()
        join_condition = [
            col(f"batch.{name}").eqNullSafe(col(f"seen.{name}")) for name in keys
        ]
        batch = batch.alias("batch")
        seen = seen.alias("seen")
        if fits_broadcast(batch) and not fits_broadcast(seen):
            # Broadcast the small batch to find its duplicates without shuffling the archive.
            seen = seen.join(broadcast(batch), join_condition, "semi")
        return batch.join(seen, join_condition, "anti")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        existing_paths = [path for path in paths if exists(self.spark, path)]
        reader = self.spark.read.schema(
            f"{self.schema}, period bigint, batch_id bigint"
        )
        if existing_paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*existing_paths)


def _repartition_for_write(df: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
    """Repartition by period, salting large periods so their files are written in parallel."""
    file_counts = {
        period: math.ceil(n / _ROWS_PER_FILE) for period, n in row_counts.items()
    }
    salt_buckets = (
        when(col("period") == period, n) for period, n in file_counts.items() if n > 1
    )
    salt = assign_salt(coalesce(*salt_buckets, lit(1)), *df.columns)
    n_partitions = min(sum(file_counts.values()), shuffle_partitions(df.sparkSession))
    return df.repartition(n_partitions, "period", salt)
