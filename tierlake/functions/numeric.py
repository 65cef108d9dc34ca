"""Arithmetic and aggregate expressions that handle zeros, nulls and empty input safely."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, try_divide, when


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the inclusive range ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def category_counts(value: Column, categories: Mapping[str, object]) -> list[Column]:
    """Build crosstab columns: one named count per category, 0 if no rows match.

    Unlike ``pivot``, these can be combined with other aggregates and need no second shuffle.
    """
    return [
        count_if(value == category).alias(name) for name, category in categories.items()
    ]
