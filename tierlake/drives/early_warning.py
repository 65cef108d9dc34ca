"""A model of which drives are about to fail, from their health so far."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    lit,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from tierlake.drives.cleaning import drive_days
from tierlake.functions.numeric import clip
from tierlake.functions.vectors import dot
from tierlake.plans.lineage import materialize

PREDICTION_HORIZON_DAYS = 14


def score_from_date(readings: DataFrame, first_day: date) -> DataFrame:
    """Per working drive and day from ``first_day`` on: ``fails_soon`` and its predicted ``risk``.

    The model is a logistic regression. It learns only from the readings before that day, and so
    knows of no later failure. There are no rows without any to learn from.
    """
    day = col("snapshot_date")
    fails_soon = col("fails_soon")
    cases = materialize(_build_features(readings))
    label = (fails_soon & (col("failed_on") < first_day)).cast("int").alias("label")
    features = array_to_vector("signs").alias("features")
    training = cases.filter(day < first_day).select(label, features)
    rate = training.agg(avg("label")).first()[0]
    risk = lit(rate).cast("double")
    if rate is not None and 0 < rate < 1:
        regression = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
        )
        model = regression.fit(training)
        log_odds = model.intercept + dot(
            col("signs"), lit(model.coefficients.toArray())
        )
        risk = 1 / (1 + exp(-log_odds))
    scored = cases.filter((day >= first_day) & lit(rate is not None))
    return scored.select("serial_number", day, fails_soon, risk.alias("risk"))


def _build_features(readings: DataFrame) -> DataFrame:
    """Each drive's days before its first failure, with the ``signs`` known by then.

    There is one row per drive and day, so the calendar bounds each drive's window.
    """
    day = col("snapshot_date")
    drive = Window.partitionBy("serial_number")

    def until(days_ago: int, since: int = Window.unboundedPreceding) -> Window:
        return drive.orderBy(unix_date(day)).rangeBetween(since, -days_ago)

    def growth(days: int) -> Column:
        first = F.min("reallocated_sectors").over(until(0))
        return sectors - coalesce(F.max("reallocated_sectors").over(until(days)), first)

    sectors = F.max("reallocated_sectors").over(until(0))
    warming = avg("temperature").over(until(0, -6)) - avg("temperature").over(until(0))
    signs = [
        sectors.isNull(),
        log1p(sectors),
        *(log1p(growth(days)) for days in (3, 7, 21)),
        growth(PREDICTION_HORIZON_DAYS) > 0,
        log1p(F.max("power_on_hours").over(until(0))),
        clip(warming, -10.0, 10.0),
    ]
    failed_on = F.min(when(col("failure") == 1, day)).over(drive)
    # A drive that is listed under two models is still one drive.
    days = drive_days(readings.withColumn("drive_model", lit("")))
    described = days.select(
        "serial_number",
        day,
        failed_on.alias("failed_on"),
        coalesce(datediff(failed_on, day) <= PREDICTION_HORIZON_DAYS, lit(False)).alias(
            "fails_soon"
        ),
        array(*(zeroifnull(sign.cast("double")) for sign in signs)).alias("signs"),
    )
    return described.filter(col("failed_on").isNull() | (day < col("failed_on")))
