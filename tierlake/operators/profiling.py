"""Column profiling: missing-value counts and summary statistics for raw data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    stddev_samp,
    struct,
    trim,
    when,
)

from tierlake.functions.numeric import is_finite, sum_or_zero
from tierlake.functions.text import is_placeholder


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in a single scan, returning one row per column.

    Null and non-finite values are counted separately and excluded from the statistics.
    """

    def profile_column(name: str) -> Column:
        value = col(name).cast("double")
        finite_value = when(is_finite(value), value)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(~is_finite(value)).alias("non_finite_count"),
            count(finite_value).alias("value_count"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )

    profiles_df = df.agg(
        array(*(profile_column(name) for name in columns)).alias("profiles")
    )
    return profiles_df.select(inline("profiles"))


def text_profile(df: DataFrame, column: str, placeholders: Sequence[str]) -> DataFrame:
    """Return a one-row profile of a text column's null, blank, placeholder and populated values.

    Values are trimmed before comparison.
    """
    text, frequency = col("text"), col("count")
    matches_placeholder = is_placeholder(text, placeholders)
    is_present = (text != "") & ~matches_placeholder
    frequencies_df = df.groupBy(trim(column).alias("text")).count()
    return frequencies_df.agg(
        sum_or_zero(frequency).alias("row_count"),
        sum_or_zero(when(text.isNull(), frequency)).alias("null_count"),
        sum_or_zero(when(text == "", frequency)).alias("blank_count"),
        sum_or_zero(when(matches_placeholder, frequency)).alias("placeholder_count"),
        sum_or_zero(when(is_present, frequency)).alias("present_count"),
        count_if(is_present).alias("distinct_count"),
        F.max(when(is_present, length(text))).alias("max_length"),
    )
