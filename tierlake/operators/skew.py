"""Data skew detection and hot-key salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from tierlake.operators.ranking import top_n_per_group
from tierlake.session import shuffle_partitions

SAMPLE_ROWS_PER_TASK = 8
# Salt buckets are hash-partitioned, so they must be small to balance the load across tasks.
SALTS_PER_SAMPLED_ROW = 8


def assign_salt(num_salts: Column | str, *id_columns: Column | str) -> Column:
    """Return a row's salt in ``[0, num_salts)``, deterministic across task retries."""
    return pmod(xxhash64(*id_columns), num_salts)


def explode_salts(num_salts: Column | str) -> Column:
    """Return a generator expression that replicates a row for each salt in ``[0, num_salts)``."""
    num_salts_col = col(num_salts) if isinstance(num_salts, str) else num_salts
    return explode(sequence(lit(0), num_salts_col - 1))


def sample_size(df: DataFrame) -> int:
    """Return a sample size at which each sampled row represents a small part of one task's work."""
    return SAMPLE_ROWS_PER_TASK * shuffle_partitions(df.sparkSession)


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a uniform, deterministic sample of at most ``size`` distinct rows.

    Rows are hashed into ``size`` buckets, and each bucket keeps the row with the lowest value of a
    second hash. This takes one pass, needs no row count and is stable across task retries.
    """
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return (
        df.groupBy(pmod(F.hash(*df.columns), lit(size)).alias("_slot"))
        .agg(*(min_by(name, row_hash).alias(name) for name in df.columns))
        .drop("_slot")
    )


class Salting:
    """Split a table's hot keys into buckets of roughly equal size, identified by ``salt``.

    A key is hot if it appears more than once in a sample of the table, and its salt count is
    proportional to its sampled frequency. The sample affects only partitioning, never results, and
    its size bounds the broadcast list of hot keys. Salts are hashed from row content, so remove
    exact duplicates first.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._df = df
        self._key = xxhash64(*keys)
        self._row = xxhash64(*df.columns)
        hashes_df = df.select(self._key.alias("_key"), self._row.alias("_row"))
        self._hot_keys = (
            deterministic_sample(hashes_df, sample_size(df))
            .groupBy("_key")
            .agg((count("*") * SALTS_PER_SAMPLED_ROW).alias("_pieces"))
            .filter(col("_pieces") > SALTS_PER_SAMPLED_ROW)
        )

    def spread(self) -> DataFrame:
        """Return the table with a ``salt`` column, which is 0 unless the row's key is hot."""
        return self._salted(self._df, pmod(self._row, self._pieces()))

    def replicate(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row of a table with the same key columns once per ``salt`` of its key."""
        return self._salted(other_df, explode_salts(self._pieces()))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        keyed_df = df.withColumn("_key", self._key).join(
            broadcast(self._hot_keys), "_key", "left"
        )
        return keyed_df.select(*df.columns, salt.alias("salt"))

    @staticmethod
    def _pieces() -> Column:
        return coalesce("_pieces", lit(1))


def skew_profile(df: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """Return each key column's ``top`` most frequent values, with counts relative to the mean."""
    counts_df = (
        df.unpivot([], list(keys), "key_name", "key_value")
        .filter(col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("row_count"))
    )
    column_totals_df = counts_df.groupBy("key_name").agg(
        count("*").alias("distinct_keys"), F.sum("row_count").alias("rows")
    )
    order_by = [desc("row_count"), "key_value"]
    top_keys_df = top_n_per_group(counts_df, ["key_name"], order_by, top, "key_rank")
    return top_keys_df.join(broadcast(column_totals_df), "key_name").select(
        "key_name",
        "key_rank",
        "key_value",
        "row_count",
        "distinct_keys",
        (col("row_count") / col("rows")).alias("row_share"),
        (col("row_count") / (col("rows") / col("distinct_keys"))).alias("times_mean"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return keys found in at least ``share`` of non-null rows, with ``rows`` and ``total_rows``.

    A single scan builds a frequent-items sketch per task, avoiding a shuffle of all distinct
    values. It has no false negatives and overestimates ``rows`` by less than a tenth of the share.
    """
    max_items_tracked = math.ceil(50 / share)
    top_k = expr(
        f"approx_top_k({key}, {math.ceil(2 / share)}, {max_items_tracked})"
    ).alias("leaders")
    sketch_df = df.filter(col(key).isNotNull()).agg(
        top_k, count("*").alias("total_rows")
    )
    counts_df = sketch_df.select(inline("leaders"), "total_rows").toDF(
        key, "rows", "total_rows"
    )
    return counts_df.filter(col("rows") / col("total_rows") >= share)
