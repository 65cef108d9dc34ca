"""Window functions for time series with one row per calendar period.

The number of periods bounds the partition size, so a plain window is safe. For windows over raw
rows, where partitions can be heavily skewed, see :mod:`tierlake.operators.sequences`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def lag_by_period(
    value_col: str, keys: Sequence[str], period: Column, steps: int = 1
) -> Column:
    """Return the value exactly ``steps`` periods earlier, or null if that period is missing.

    ``period`` must number the periods with consecutive integers. A plain ``lag`` would skip gaps.
    """
    window = Window.partitionBy(*keys).orderBy(period).rangeBetween(-steps, -steps)
    return F.max(value_col).over(window)


def running_total(
    value_col: str, keys: Sequence[str | Column], period: Column
) -> Column:
    """Return the cumulative sum up to and including the current period."""
    window = Window.partitionBy(*keys).orderBy(period)
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
