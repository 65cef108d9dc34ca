"""Row validation, deduplication and null filling, with audit counts of the rows removed."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tierlake.functions.numeric import safe_ratio, sum_or_zero

Rules = Mapping[str, Column]
"""Conditions that a valid row must meet, keyed by failure reason. A null result fails the rule."""


def passes_rules(rules: Rules) -> Column:
    """Return a condition that is true when all rules pass."""
    return reduce(operator.and_, rules.values())


def violates_rule(rule: Column) -> Column:
    """Return a condition that is true when the rule is false or null."""
    return ~coalesce(rule, lit(False))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null for a valid row."""
    return coalesce(*(when(violates_rule(rule), name) for name, rule in rules.items()))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Simple predicates are pushed down to the scan."""
    return df.filter(passes_rules(rules))


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the maximum ``order_by`` per key, breaking ties on the other columns.

    Unlike ``dropDuplicates``, the result does not depend on input order. Partial aggregation runs
    within each task first, so hot keys add no extra cost.
    """
    return _deduplicate_by(df, keys, order_by, F.max)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the minimum ``order_by`` per key. See :func:`deduplicate_by_max`."""
    return _deduplicate_by(df, keys, order_by, F.min)


def _deduplicate_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_survivor")
    )
    return deduplicated.select(*keys, "_survivor.*").select(*df.columns)


def fill_missing(
    df: DataFrame, fill_specs: Mapping[str, tuple[Column, object]]
) -> DataFrame:
    """Replace missing values with defaults and count the replacements in ``filled_fields``.

    ``fill_specs`` maps a column name to its cleaned expression (null if invalid) and its default.
    """
    filled = {
        name: coalesce(value, lit(default))
        for name, (value, default) in fill_specs.items()
    }
    null_flags = [value.isNull().cast("int") for value, _ in fill_specs.values()]
    return df.withColumns({**filled, "filled_fields": reduce(operator.add, null_flags)})


def cleaning_audit(df: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    """Return a one-row audit of invalid, duplicate and clean row counts, computed in one pass.

    An invalid row counts under the first rule it fails. Of the valid rows, one per key counts in
    ``clean_rows`` and the rest in ``duplicate_rows``. ``removed_pct`` is 0 for empty input.
    """
    failed_rule = col("_fault")
    row_count = col("count")
    groups = (
        df.withColumn("_fault", first_failed_rule(rules))
        .groupBy(
            failed_rule,
            *(when(failed_rule.isNull(), col(key)).alias(key) for key in keys),
        )
        .count()
    )
    counts = groups.agg(
        sum_or_zero(row_count).alias("raw_rows"),
        *(
            sum_or_zero(when(failed_rule == name, row_count)).alias(name)
            for name in rules
        ),
        sum_or_zero(when(failed_rule.isNull(), row_count - 1)).alias("duplicate_rows"),
        count_if(failed_rule.isNull()).alias("clean_rows"),
    )
    return counts.withColumn("removed_pct", _removed_pct())


def removal_summary(
    df: DataFrame, rules: Rules, clean_row_count: int
) -> dict[str, float]:
    """Return the :func:`cleaning_audit` metrics for a job that has already written its clean rows.

    The duplicate count is derived from ``clean_row_count``, which avoids reshuffling the input.
    """
    failed_rule = col("_fault")
    counts = df.select(first_failed_rule(rules).alias("_fault")).agg(
        count("*").alias("raw_rows"),
        *(count_if(failed_rule == name).alias(name) for name in rules),
        (count_if(failed_rule.isNull()) - clean_row_count).alias("duplicate_rows"),
        lit(clean_row_count).alias("clean_rows"),
    )
    return counts.withColumn("removed_pct", _removed_pct()).first().asDict()


def _removed_pct() -> Column:
    percentage = safe_ratio(
        100 * (col("raw_rows") - col("clean_rows")), col("raw_rows")
    )
    return F.round(coalesce(percentage, lit(0.0)), 2)
