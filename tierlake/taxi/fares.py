"""Fare analysis: quantiles, anomaly detection and a fare prediction model."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
)

from tierlake.operators.quantiles import outlier_fences
from tierlake.plans.lineage import materialize
from tierlake.taxi.cleaning import TRIP_DETAIL_COLUMNS, duration_seconds

PERCENTILES = (25, 50, 75, 99)
# The rank error of an approximate quantile is at most the trip count divided by this value.
QUANTILE_ACCURACY = 2_000
MAX_METERED_MINUTES = 240
REWEIGHT_ITERATIONS = 2


def approx_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate fare quartiles and the 99th percentile per pickup zone with a bounded sketch."""
    probabilities = [p / 100 for p in PERCENTILES]
    estimates = percentile_approx("fare_amount", probabilities, QUANTILE_ACCURACY)
    zone_stats = (
        trips.dropna(subset="pu_location_id")
        .groupBy("pu_location_id")
        .agg(count("*").alias("trips"), estimates.alias("fares"))
    )
    quantile_cols = (
        col("fares")[i].alias(f"fare_p{p}") for i, p in enumerate(PERCENTILES)
    )
    return zone_stats.select("pu_location_id", "trips", *quantile_cols)


def find_fare_anomalies(trips: DataFrame) -> DataFrame:
    """Return valid trips with a fare outside the IQR fences of their one-mile distance bucket."""
    # Use cents so that quartiles and fences are exact in floating point and a fare equal to a
    # fence is not flagged.
    fare_cents = (col("fare_amount") * 100).cast("double")
    whole_miles = floor("trip_distance").cast("int").alias("whole_miles")
    binned = trips.select(*TRIP_DETAIL_COLUMNS, whole_miles)
    # Safe to broadcast: valid trips are at most 500 miles long, so there are at most 501 rows.
    fences = broadcast(outlier_fences(binned, ["whole_miles"], fare_cents))
    lower = col("lower_fence")
    upper = col("upper_fence")
    return (
        binned.join(fences, "whole_miles")
        .filter(~fare_cents.between(lower, upper))
        .select(
            *binned.columns,
            (lower / 100).alias("lower_fence"),
            (upper / 100).alias("upper_fence"),
        )
    )


def predict_fares(trips: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on trips before ``cutoff_date`` and predict fares for trips on or after it.

    The model is linear because meters charge for distance and time. Iteratively reweighted least
    squares downweights large residuals, making the fit robust to inflated and waived fares.
    Returns an empty DataFrame if there is no training data.
    """
    features = _meter_features()
    featurized = materialize(trips.select(*TRIP_DETAIL_COLUMNS)).withColumns(features)
    is_training = col("pickup_at") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")
    label = col("fare_amount").cast("double").alias("label")
    bins = materialize(
        _bin_trips(featurized.filter(is_training).select(*features, label))
    )
    if bins.isEmpty():
        return featurized.select(
            *TRIP_DETAIL_COLUMNS, lit(0.0).alias("predicted_fare")
        ).limit(0)

    training = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(bins)
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")

    def fit_fare_expr(weight: Column) -> Column:
        model = regression.fit(training.withColumn("weight", weight))
        coefficients = zip(features, model.coefficients.tolist())
        return model.intercept + sum(col(name) * coef for name, coef in coefficients)

    fare_expr = fit_fare_expr(col("trips"))
    for _ in range(REWEIGHT_ITERATIONS):
        clipped_residual = greatest(F.abs(col("label") - fare_expr), lit(1.0))
        fare_expr = fit_fare_expr(col("trips") / clipped_residual)
    predicted_fare = greatest(fare_expr, lit(0.0)).alias("predicted_fare")
    return featurized.filter(~is_training).select(*TRIP_DETAIL_COLUMNS, predicted_fare)


def _bin_trips(samples: DataFrame) -> DataFrame:
    """Bin every column on a log scale (about 10% wide); return means and trip counts per bin.

    Every trip contributes to the fit, but each iteration scans only a bounded number of bins.
    """
    bin_cols = (
        ceil(10 * log1p(name)).alias(f"{name}_step") for name in samples.columns
    )
    mean_cols = (avg(name).alias(name) for name in samples.columns)
    return samples.groupBy(*bin_cols).agg(*mean_cols, count("*").alias("trips"))


def _meter_features() -> dict[str, Column]:
    """Build distance and duration features, each with a fallback for when the other is invalid."""
    miles = col("trip_distance")
    minutes = duration_seconds() / 60
    has_valid_duration = minutes <= MAX_METERED_MINUTES
    return {
        "miles": miles,
        "minutes": when(has_valid_duration, minutes).otherwise(0.0),
        "untimed_miles": when(has_valid_duration, 0.0).otherwise(miles),
        "unmeasured_minutes": when(
            has_valid_duration & (miles == 0), minutes
        ).otherwise(0.0),
    }
