"""Benchmark UDF overhead against built-in functions with three implementations of trip speed."""

from collections.abc import Callable
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, pandas_udf, udf

from tierlake.functions.times import SECONDS_PER_HOUR
from tierlake.plans.execution import compare_timings
from tierlake.plans.lineage import checkpoint, materialize
from tierlake.sources.layers import Lake
from tierlake.taxi.cleaning import duration_seconds


def speed_variants() -> dict[str, Callable[[Column, Column], Column]]:
    """Return built-in, Python UDF and pandas UDF variants that convert miles and seconds to mph."""

    def mph_builtin(miles: Column, seconds: Column) -> Column:
        return miles / (seconds / SECONDS_PER_HOUR)

    @udf("double", useArrow=False)
    def mph_python_udf(miles: float, seconds: float) -> float:
        return miles / (seconds / SECONDS_PER_HOUR)

    @pandas_udf("double")
    def mph_pandas_udf(miles: pd.Series, seconds: pd.Series) -> pd.Series:
        return miles / (seconds / SECONDS_PER_HOUR)

    return {
        "builtin": mph_builtin,
        "per_row": mph_python_udf,
        "per_batch": mph_pandas_udf,
    }


def compare_variants(trips: DataFrame, lake: Lake, repeats: int = 1) -> DataFrame:
    """Compute speed statistics for valid trips by hour of day with each variant.

    The ``speed_variants`` report records each variant's runtime in seconds on the same
    materialized input.
    """
    input_df = materialize(
        trips.select(
            hour("pickup_at").alias("hour_of_day"),
            "trip_distance",
            duration_seconds().alias("seconds"),
        )
    )

    def run_variant(
        variant: str, speed_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        speeds = input_df.withColumn(
            "mph", speed_fn(col("trip_distance"), col("seconds"))
        )
        hourly = speeds.groupBy(lit(variant).alias("variant"), "hour_of_day").agg(
            count("*").alias("trips"),
            avg("mph").alias("mean_mph"),
            F.max("mph").alias("max_mph"),
        )
        return checkpoint(hourly)

    benchmarks = {
        name: partial(run_variant, name, fn) for name, fn in speed_variants().items()
    }
    timings = compare_timings(benchmarks, repeats)
    lake.report("speed_variants", {variant: seconds for variant, _, seconds in timings})
    return reduce(DataFrame.unionByName, (hourly for _, hourly, _ in timings))
