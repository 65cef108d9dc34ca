"""Test helpers for inspecting Spark jobs and comparing results with DuckDB or expected rows."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.layers import Lake

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def interrupt_at(target: type, method: str) -> AbstractContextManager:
    """Patch the method to raise ``Stopped`` while the context is active."""
    return patch.object(target, method, side_effect=Stopped)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_sorted_rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    return _sort_rows(table.collect() if isinstance(table, DataFrame) else table)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def scratch_table_sizes(scratch_dir: Path) -> list[int]:
    """Return the size in bytes of each intermediate table in the shared scratch directory."""
    tables = scratch_dir.glob("tierlake/table-*")
    return [
        sum(file.stat().st_size for file in table.glob("*.parquet")) for table in tables
    ]


@contextmanager
def shuffles_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, filled on exit with the shuffle ``rows`` and ``bytes`` the block wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        metrics.update(
            rows=stage_data.shuffleWriteRecords(), bytes=stage_data.shuffleWriteBytes()
        )


def report(lake: Lake, name: str) -> dict:
    """Load a job's JSON metrics report."""
    return json.loads(Path(lake.root, "reports", f"{name}.json").read_text())


def read_published(lake: Lake, name: str) -> DataFrame:
    """Read the Parquet copy of a result published to the gold layer."""
    return lake.spark.read.parquet(f"{lake.root}/gold/parquet/{name}")


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns, types and rows match DuckDB's result for ``sql`` on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(column_type).lower() for column_type in expected.types]
        columns = list(
            zip(expected.columns, (_SPARK_TYPES.get(name, name) for name in types))
        )
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        assert_same_rows(df, expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
