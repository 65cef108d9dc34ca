"""Fact-to-dimension joins that handle large dimensions and skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tierlake.functions.numeric import sum_or_zero
from tierlake.operators.skew import Salting
from tierlake.plans.inspection import fits_broadcast

_FACT_PRESERVING_JOINS = ("inner", "left", "semi", "anti")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it fits and a salted join otherwise.

    Spark overestimates the size of a dimension that is itself a join result. In that case, pass a
    table with the same rows as ``sized_like`` to use its size estimate instead.
    """
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return facts.join(broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``facts`` to spread it over several tasks.

    Only dimension rows with hot keys are replicated. AQE does not split a skewed join whose
    dimension comes directly from an aggregation on the join key, as any deduplicated one does.
    """
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(
            f"a salted join must be one of {_FACT_PRESERVING_JOINS}, not {how!r}"
        )
    salting = Salting(facts, keys)
    return (
        salting.spread()
        .join(salting.replicate(dimension), [*keys, "salt"], how)
        .drop("salt")
    )


def union_and_sum(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Union the tables and sum every non-key column per key, using 0 where a table lacks the key.

    This replaces full outer joins between aggregates with a single shuffle.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    totals = [
        sum_or_zero(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*totals)
