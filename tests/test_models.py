"""Test model accuracy on holdout data and the error bounds of estimates."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import connect_duckdb
from tierlake.accidents import queries as accidents
from tierlake.drives.cleaning import READINGS
from tierlake.drives.early_warning import score_from_date
from tierlake.films.cleaning import RATINGS, clean_ratings
from tierlake.films.sql import FILM_VIEWS
from tierlake.plans.lineage import materialize
from tierlake.taxi import queries as taxi
from tierlake.taxi.sql import TAXI_VIEWS

HOLDOUT_SQL = f"""{FILM_VIEWS}
SELECT user_id, movie_id, rating FROM clean_ratings
QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
    AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1
"""


def run_reference_sql(sql: str, data_dir: str):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


@pytest.fixture(scope="module")
def ratings(spark, sample_tables):
    return materialize(clean_ratings(RATINGS.read(spark, sample_tables)))


def test_injury_model_scores_serious_injuries_higher(spark, sample_tables):
    # Once an Observation has been used, a model that references the session cannot be serialized.
    spark.range(1).observe(Observation(), count("*")).collect()
    scored = accidents.injury_severity_model(spark, sample_tables).toPandas()
    positives, negatives = (
        scored.risk[scored.is_serious == label].to_numpy() for label in (True, False)
    )
    area_under_roc = np.greater.outer(positives, negatives).mean()
    assert scored.person_id.is_unique and area_under_roc > 0.65


def test_drive_model_scores_failing_drives_higher_without_data_leakage(
    spark, sample_tables
):
    readings = READINGS.read(spark, f"{Path(sample_tables).parent}/sf0.1")
    start_date = date(2024, 7, 1)
    scored = score_from_date(readings, start_date).toPandas()
    positives = scored.risk[scored.fails_soon]
    negatives = np.sort(scored.risk[~scored.fails_soon])
    area_under_roc = np.searchsorted(negatives, positives).mean() / len(negatives)
    assert area_under_roc > 0.7

    scored_to_cutoff = score_from_date(
        readings.where("snapshot_date < '2024-07-04'"), start_date
    ).toPandas()
    joined = scored_to_cutoff.merge(scored, on=["serial_number", "snapshot_date"])
    assert len(joined) == len(scored_to_cutoff) > 0
    np.testing.assert_allclose(joined.risk_x, joined.risk_y, rtol=1e-4)


def test_fare_model_outperforms_mean_baseline(spark, sample_tables):
    trips = run_reference_sql(f"{TAXI_VIEWS} FROM valid_trips", sample_tables)
    is_holdout = trips.pickup_at >= "2025-05-01"
    predictions = taxi.taxi_fare_model(spark, sample_tables).toPandas()
    fares = predictions.fare_amount.astype(float)

    assert sorted(fares) == sorted(trips.fare_amount[is_holdout])
    baseline_mae = (fares - trips.fare_amount[~is_holdout].mean()).abs().mean()
    assert (fares - predictions.predicted_fare).abs().mean() < 0.5 * baseline_mae
