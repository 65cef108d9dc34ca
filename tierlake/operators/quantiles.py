"""Exact quantiles and outlier fences for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory. This
module counts the values and ranks them in range slices, so no task ever holds a large group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tierlake.operators.sequences import with_window_columns
from tierlake.plans.lineage import materialize


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value`` and any named ``sums``.

    Quantile p is interpolated linearly at the zero-based position p(n-1) among the n non-null
    values. It is null if all values in the group are null.
    """
    sums = sums or {}
    frequencies_df = df.groupBy(*group_by, value.cast("double").alias("_value")).agg(
        count(value).alias("_copies"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    ranked_df = with_window_columns(
        materialize(frequencies_df),
        group_by,
        ["_value"],
        running={"_through": col("_copies")},
        overall={"_size": col("_copies")},
    )
    return ranked_df.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(_interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
    )


def _interpolate_quantile(p: float) -> Column:
    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col("_value")))

    position = p * (col("_size") - 1)
    lower = get_value_at_rank(floor(position))
    upper = get_value_at_rank(ceil(position))
    fraction = F.max(position % 1)
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def outlier_fences(
    df: DataFrame, group_by: Sequence[str], value: Column, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute Tukey's fences per group, ``iqr_multiplier`` times the IQR below Q1 and above Q3."""
    q1, q3 = col("_first"), col("_third")
    margin = iqr_multiplier * (q3 - q1)
    return exact_quantiles(
        df, group_by, value, {"_first": 0.25, "_third": 0.75}
    ).select(
        *group_by,
        (q1 - margin).alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )
