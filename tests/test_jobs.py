"""Test jobs end to end on raw files written without Spark, comparing results to reference SQL."""

import csv
import gzip
import json
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    read_published,
    report,
    collect_sorted_rows,
)
from tierlake.accidents import job as accident_job
from tierlake.accidents import sql as accident_sql
from tierlake.accidents.cleaning import TABLES as ACCIDENT_TABLES
from tierlake.bikes import job as bike_job
from tierlake.cli import JOBS
from tierlake.drives import job as drive_job
from tierlake.drives import sql as drive_sql
from tierlake.sources.shapes import WrongShape
from tierlake.taxi import job as taxi_job
from tierlake.taxi import sql as taxi_sql
from tierlake.taxi.incremental import TripHistory, delivery_summary


@pytest.fixture
def inputs(tmp_path) -> Path:
    (tmp_path / "inputs").mkdir()
    return tmp_path / "inputs"


def export_csv(
    data_dir: str, name: str, inputs: Path, separator=",", encoding="utf-8"
) -> None:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    with open(
        inputs / f"{name}.csv", "w", newline="", encoding=encoding, errors="replace"
    ) as file:
        writer = csv.DictWriter(file, table.column_names, delimiter=separator)
        writer.writeheader()
        for row in table.to_pylist():
            writer.writerow(
                {key: value if value == value else "NaN" for key, value in row.items()}
            )


def assert_published_matches_sql(lake, sql_module, data_dir: str, *names: str) -> None:
    for name in names:
        assert_matches_sql(
            read_published(lake, name), getattr(sql_module, name.upper()), data_dir
        )


def assert_row_counts_reconcile(metrics: dict) -> None:
    counts = [
        count
        for name, count in metrics.items()
        if name not in ("raw_rows", "removed_pct")
    ]
    assert (
        min(counts) >= 0
        and sum(counts) == metrics["raw_rows"] > metrics["clean_rows"] > 0
    )


def partitions(lake, table: str) -> list[str]:
    return sorted(path.name for path in Path(lake.root, "silver", table).glob("*=*"))


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_fails_on_missing_input(job, inputs, lake):
    with pytest.raises(FileNotFoundError):
        job(str(inputs), lake)


def test_accident_job(sample_tables, inputs, lake):
    for table in ACCIDENT_TABLES:
        export_csv(sample_tables, table.name, inputs, ";", "latin-1")
    totals = accident_job.run(str(inputs), lake).toPandas()

    assert_published_matches_sql(
        lake,
        accident_sql,
        sample_tables,
        "severity_by_weather",
        "accidents_by_hour_weekday",
        "department_accident_ranking",
        "road_user_profiles",
        "accident_four_table_crosstab",
    )
    expected_partitions = [f"accident_year={year}" for year in totals.accident_year]
    for table, metrics in report(lake, "cleaning").items():
        assert_row_counts_reconcile(metrics)
        assert totals[table.removeprefix("accident_")].sum() == metrics["clean_rows"]
        assert partitions(lake, table) == expected_partitions


def test_taxi_job_reads_files_with_and_without_congestion_fee_column(
    sample_tables, inputs, lake
):
    trips = pq.read_table(f"{sample_tables}/taxi_trips.parquet")
    is_pre_fee = pc.less(pc.year(trips["file_month"]), 2025)
    for subset in (
        trips.filter(is_pre_fee).drop("cbd_congestion_fee"),
        trips.filter(pc.invert(is_pre_fee)),
    ):
        pq.write_to_dataset(subset, inputs / "taxi_trips", ["file_month", "service"])
    export_csv(sample_tables, "taxi_zones", inputs)
    monthly = taxi_job.run(str(inputs), lake).toPandas()

    assert_published_matches_sql(
        lake,
        taxi_sql,
        sample_tables,
        "taxi_revenue_by_hour",
        "taxi_tip_by_zone",
        "taxi_duration_by_weekday",
        "taxi_top_routes",
        "taxi_fare_anomalies",
    )
    assert_row_counts_reconcile(report(lake, "cleaning"))
    assert monthly.trips.sum() == report(lake, "cleaning")["clean_rows"]


def test_bike_job(spark, inputs, lake):
    def make_feed_json(**fields) -> str:
        return json.dumps(
            {"data": {"stations": [{"station_id": 1, **fields}]}}, indent=1
        )

    def make_status_json(timestamp: int, bikes: int) -> str:
        return make_feed_json(
            last_reported=timestamp,
            num_bikes_available=bikes,
            num_docks_available=8 - bikes,
        )

    documents = {
        # The last document is deliberately truncated to produce invalid JSON.
        "station_status": [
            make_status_json(0, 0),
            make_status_json(0, 0),
            make_status_json(60, 4),
            make_status_json(90, 1)[:30],
        ],
        "station_information": [
            make_feed_json(name="Old", capacity=4),
            make_feed_json(name="New", capacity=8),
        ],
    }
    for feed, bodies in documents.items():
        (inputs / feed).mkdir()
        for mtime, body in enumerate(bodies):
            (inputs / feed / f"{mtime}.json").write_text(body)
            os.utime(inputs / feed / f"{mtime}.json", (mtime, mtime))

    assert collect_sorted_rows(bike_job.run(str(inputs), lake)) == [(0, 2, 1, 0, 4, 8)]
    assert report(lake, "polls") == {"ok": 5, "not_json": 1}
    audit = read_published(lake, "bike_feed_audit").where("feed = 'station_status'")
    assert collect_sorted_rows(audit.select("outcome", "polls")) == [
        ("not_json", 1),
        ("ok", 3),
    ]
    assert collect_sorted_rows(read_published(lake, "bike_station_occupancy")) == [
        (1, "New", 8, 2, 2, 0.5, 0, 0.25)
    ]
    assert collect_sorted_rows(read_published(lake, "bike_station_turnover")) == [
        (1, 2, 0, 4, 60)
    ]
    assert collect_sorted_rows(read_published(lake, "bike_station_downtime")) == [
        (1, 60, 60, 0, 0)
    ]
    assert spark.read.parquet(f"{lake.root}/quarantine/bike_feeds").count() == 1


def test_drive_job(sample_tables, inputs, lake):
    export_csv(sample_tables, "drive_days", inputs)
    drive_job.run(str(inputs), lake)
    assert_published_matches_sql(
        lake,
        drive_sql,
        sample_tables,
        "drive_monthly_fleet",
        "drive_failure_rate_by_model",
        "drive_failure_rate_by_wear",
        "drive_quarterly_failure_trend",
        "drive_health_changes",
        "drive_temperature_series",
    )
    assert_row_counts_reconcile(report(lake, "cleaning"))


def test_taxi_intake_maps_columns_and_parses_file_names(inputs, lake):
    trips_dir = inputs / "taxi_trips"
    trips_dir.mkdir()
    header = "fare_amount,PULocationID,DOLocationID,tpep_pickup_datetime,tpep_dropoff_datetime,"
    header += (
        "trip_distance,passenger_count,payment_type,tip_amount,total_amount,VendorID\n"
    )
    trip = "9.50,4,5,2024-07-02 08:00:00,2024-07-02 08:10:00,1.5,1,1,1.00,10.50,2\n"
    (trips_dir / "green_tripdata_2024-07.csv").write_text(
        header + trip + trip + f"-{trip}"
    )
    (trips_dir / "yellow_tripdata_2024-08.csv").write_text(header)
    expected = [
        (date(2024, 7, 1), "green", "csv", 3, 1, 1, 1, 10.5, datetime(2024, 7, 2, 8)),
        (date(2024, 8, 1), "yellow", "csv", 0, 0, 0, 0, 0, None),
    ]
    assert collect_sorted_rows(JOBS["taxi-intake"](str(inputs), lake)) == expected

    (trips_dir / "green_tripdata_2024-09.csv").write_text(
        header.replace("PULocationID", "zone")
    )
    with pytest.raises(WrongShape, match="pu_location_id"):
        JOBS["taxi-intake"](str(inputs), lake)
    assert partitions(lake, "taxi_trips") == ["file_month=2024-07-01"]
