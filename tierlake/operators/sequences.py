"""Running totals and lag values over ordered groups of any size.

A standard window sorts an entire group in one task. This module range-partitions large groups into
slices that run as separate windows. A small broadcast table carries each slice's totals and last
values over to subsequent slices. The rows are shuffled once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tierlake.operators.skew import sample_size, deterministic_sample


def with_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``group_by`` and sorted ascending by ``order_by``.

    Rows must be unique on those columns combined. Each mapping pairs an output column name with an
    expression. ``running`` computes its cumulative sum through the current row and ``overall`` its
    group total, both treating null as 0. ``previous`` lags it by one row, and is null in a group's
    first row. The input is scanned three times, so pass a stored table or the result of a shuffle.
    """
    running, overall, previous = running or {}, overall or {}, previous or {}
    sum_inputs = {
        name: coalesce(expr, lit(0)) for name, expr in {**running, **overall}.items()
    }
    sliced_df = slice_groups(df, group_by, order_by).withColumns(
        {**sum_inputs, **previous, "_group": struct(*group_by)}
    )
    carry_df = _compute_slice_carryover(
        sliced_df.filter("_is_split"), order_by, running, overall, previous
    )

    slice_window = Window.partitionBy(*group_by, "_slice")
    ordered_window = slice_window.orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = sliced_df.withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in running},
            **{name: F.sum(name).over(slice_window) for name in overall},
            **{name: lag(name).over(ordered_window) for name in previous},
            "_opens_slice": row_number().over(ordered_window) == 1,
        }
    )
    carry = col("_carry")
    return windowed_df.join(broadcast(carry_df), ["_group", "_slice"], "left").select(
        *df.columns,
        *((col(name) + coalesce(carry[name], lit(0))).alias(name) for name in running),
        *(coalesce(carry[name], name).alias(name) for name in overall),
        *(
            when(col("_opens_slice"), carry[name]).otherwise(col(name)).alias(name)
            for name in previous
        ),
    )


def slice_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``_slice`` ID, non-decreasing in each group's sort order, and an ``_is_split`` flag.

    Each row of a fixed-size sample becomes a slice boundary in its group. A group's slice count is
    therefore proportional to its row count, regardless of the data distribution, and the sample
    size bounds the broadcast.
    """
    max_samples = sample_size(df)
    sort_key = struct(*order_by)
    keyed_df = df.withColumn("_key", xxhash64(*group_by))
    bounds_df = (
        deterministic_sample(keyed_df.select("_key", *order_by), max_samples)
        .groupBy("_key")
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )
    joined_df = keyed_df.join(broadcast(bounds_df), "_key", "left").withColumn(
        "_position", sort_key
    )
    joined_df = assign_slice_ids(joined_df, max_samples)
    return joined_df.select(
        *df.columns, "_slice", col("_cuts").isNotNull().alias("_is_split")
    )


def assign_slice_ids(df: DataFrame, max_bounds: int) -> DataFrame:
    """Add ``_slice``, the number of sorted boundaries in ``_cuts`` at or before ``_position``."""
    df = df.withColumn("_slice", lit(0))
    # Binary search, with one projection per step.
    for step in (2**bit for bit in reversed(range(max_bounds.bit_length()))):
        bound_reached = f"get(_cuts, _slice + {step - 1}) <= _position"
        df = df.withColumn("_slice", F.expr(f"_slice + if({bound_reached}, {step}, 0)"))
    return df


def _compute_slice_carryover(
    df: DataFrame,
    order_by: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute running-sum offsets, group totals and lag values for each slice of a split group.

    The result has at most two rows per slice boundary.
    """
    slice_summary_df = df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in (*running, *overall)),
        *(max_by(name, struct(*order_by)).alias(name) for name in previous),
    )
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *(F.sum(name).over(group_window).alias(name) for name in overall),
        *(lag(name).over(ordered_window).alias(name) for name in previous),
    )
    return slice_summary_df.select("_group", "_slice", carry.alias("_carry"))
