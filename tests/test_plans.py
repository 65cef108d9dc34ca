"""Test the physical plan properties that keep queries fast on large inputs."""

import re
import threading

import pytest

from tests.support import physical_plan
from tierlake.bikes import queries as bikes
from tierlake.drives import queries as drives
from tierlake.films import queries as films
from tierlake.films.cleaning import RATINGS, clean_ratings
from tierlake.films.job import store_ratings
from tierlake.plans.execution import run_concurrently
from tierlake.taxi import queries as taxi


def test_clean_ratings_uses_predicate_pushdown_and_hash_deduplication(
    spark, sample_tables
):
    plan = physical_plan(clean_ratings(RATINGS.read(spark, sample_tables)))
    assert plan.count("Exchange") == 1 and "Sort" not in plan
    assert "partial_max" in plan and "PushedFilters: [IsNotNull" in plan


def test_scan_prunes_unused_columns(spark, sample_tables):
    plan = physical_plan(drives.drive_health_changes(spark, sample_tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema
        == "serial_number:string,snapshot_date:date,reallocated_sectors:bigint"
    )


@pytest.mark.parametrize(
    "query",
    [films.ratings_cleaning_audit, films.ratings_numeric_profile, taxi.taxi_rule_audit],
)
def test_audit_scans_table_once(spark, sample_tables, query):
    assert physical_plan(query(spark, sample_tables)).count("FileScan") == 1


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        films.genre_yearly_trend,
        films.ratings_by_release_decade,
        taxi.taxi_top_routes,
        bikes.bike_station_occupancy,
    ],
)
def test_large_dimension_avoids_broadcast_and_cartesian_joins(
    spark, sample_tables, query
):
    assert not re.search(
        "Broadcast|Cartesian", physical_plan(query(spark, sample_tables))
    )


def test_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=30)
    finished = []

    def fail():
        barrier.wait()
        raise ValueError("first step")

    with pytest.raises(ValueError, match="first step"):
        run_concurrently(spark, {1: fail, 2: lambda: finished.append(barrier.wait())})
    assert finished
