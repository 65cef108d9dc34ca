"""Salted joins on skewed hash keys, based on precomputed row counts.

The counts identify hot keys exactly, which avoids sampling rows that are expensive to compute.
The salt is XORed into the hash, which keeps shuffled rows narrow and lets Spark use radix sort.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, log, when

from tierlake.functions.numeric import sum_or_zero
from tierlake.operators.skew import explode_salts, assign_salt
from tierlake.session import shuffle_partitions

# Splits are hash partitioned, so they must be small to balance the load across tasks.
SPLITS_PER_TASK = 8
# Split counts are rounded up to a power of this factor, so each row needs only a few set lookups.
_TIER_FACTOR = 8.0


class HashSalting:
    """Salts the 64-bit hash column ``key`` using a materialized table of per-key ``rows`` counts.

    A key is hot if its row count exceeds the split size, a fixed fraction of the rows per task.
    There are therefore fewer than ``SPLITS_PER_TASK`` hot keys per task regardless of table size,
    so they can be inlined in the query plan. Keys missing from the table are not split.
    """

    def __init__(self, counts: DataFrame, key: str) -> None:
        total_rows = counts.agg(sum_or_zero("rows")).first()[0]
        split_size = (
            total_rows // (SPLITS_PER_TASK * shuffle_partitions(counts.sparkSession))
            + 1
        )
        splits_expr = F.pow(
            _TIER_FACTOR, ceil(log(_TIER_FACTOR, col("rows") / split_size))
        ).cast("bigint")
        hot_keys = defaultdict(list)
        for value, n_splits in (
            counts.filter(col("rows") > split_size).select(key, splits_expr).collect()
        ):
            hot_keys[n_splits].append(f"{value}L")
        tiers = (
            when(expr(f"{key} IN ({', '.join(hot_keys[n])})"), n)
            for n in sorted(hot_keys)
        )
        self._key = key
        self._pieces = coalesce(*tiers, lit(1))

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Run a salted inner join. Expects distinct ``left`` rows and few ``right`` rows per key."""
        salted_left = self._salted(left, assign_salt(self._pieces, *left.columns)).drop(
            self._key
        )
        replicated_right = self._salted(right, explode_salts(self._pieces))
        return salted_left.join(replicated_right.hint("merge"), "_salted").drop(
            "_salted"
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        salted_key = col(self._key).bitwiseXOR(col("_salt")).alias("_salted")
        return df.withColumn("_salt", salt).select(*df.columns, salted_key)
