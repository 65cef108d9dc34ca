"""Test incremental table updates with late, duplicate and interrupted batches."""

import operator
import os
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    interrupt_at,
)
from tierlake.films.cleaning import RATINGS
from tierlake.films.incremental import (
    FilmTotals,
    compare_totals,
    upsert_ratings_batch,
    ratings_table,
)
from tierlake.plans.inspection import bytes_to_read
from tierlake.sources.keyed_table import KeyedTable, combine_by_column
from tierlake.sources.layers import Lake
from tierlake.taxi.incremental import TripHistory

SCHEMA = "key bigint, version int, note string"
INITIAL_RATINGS = [(1, 1, 2.0, 10), (2, 1, 4.0, 10), (3, 1, 3.0, 10), (4, 2, 1.0, 10)]
# An update, a stale rating, a higher rating with a tied timestamp, a new film and an invalid update.
INCREMENTAL_RATINGS = [
    (1, 1, 1.0, 20),
    (2, 1, 5.0, 5),
    (3, 1, 4.0, 10),
    (1, 3, 5.0, 7),
    (4, 2, 9.0, 30),
]


def merge(table: KeyedTable, *rows: tuple) -> None:
    table.merge(table.spark.createDataFrame(rows, SCHEMA))


def test_merge_upserts_rows_and_ignores_stale_versions(spark, lake):
    table = lake.keyed_table("notes", SCHEMA, ["key"])
    merge(table, (1, 1, "kept"), (2, 1, "old"), (3, 5, "newest"))
    snapshot = table.read()
    merge(table, (2, 2, None), (3, 4, "stale"), (4, 1, "new"))

    expected = [(1, 1, "kept"), (2, 2, None), (3, 5, "newest"), (4, 1, "new")]
    assert collect_sorted_rows(spark.table(table.name)) == expected
    assert collect_sorted_rows(
        table.changes(after=0).select("key", "previous.note")
    ) == [(2, "old"), (4, None)]
    assert collect_sorted_rows(snapshot) == [
        (1, 1, "kept"),
        (2, 1, "old"),
        (3, 5, "newest"),
    ]
    assert "Exchange" not in physical_plan(snapshot)


def test_table_is_stored_under_relative_lake_root(spark, tmp_path):
    table = Lake(spark, os.path.relpath(tmp_path / "our lake")).keyed_table(
        "t", SCHEMA, ["key"]
    )
    merge(table, (1, 1, "stored"))
    assert collect_sorted_rows(table.read()) == [(1, 1, "stored")]
    assert list((tmp_path / "our lake/merged/t/log").rglob("*.parquet"))


def test_interrupted_merge_is_not_visible_and_can_be_retried_after_restart(spark, lake):
    table = lake.keyed_table("notes", SCHEMA, ["key"])
    merge(table, (1, 1, "stored"))
    with interrupt_at(KeyedTable, "_mark"), pytest.raises(Stopped):
        merge(table, (1, 2, "revised"), (2, 1, "never offered again"))

    # Use another database to simulate a new session whose catalog does not contain the table.
    reopened = Lake(spark, lake.root, "restarted").keyed_table("notes", SCHEMA, ["key"])
    assert collect_sorted_rows(reopened.read()) == [(1, 1, "stored")]
    merge(reopened, (1, 2, "revised"))
    assert collect_sorted_rows(reopened.read()) == [(1, 2, "revised")]


@pytest.mark.parametrize("next_commit", [1, 2])
def test_empty_merge_does_not_expose_uncommitted_rows(spark, lake, next_commit):
    table = lake.keyed_table("notes", SCHEMA, ["key"])
    merge(table, (1, 1, "stored"))
    with interrupt_at(KeyedTable, "_mark"), pytest.raises(Stopped):
        merge(table, (2, 1, "unfinished"))
    table.merge(spark.createDataFrame([], SCHEMA), commit_no=next_commit)
    assert collect_sorted_rows(table.read()) == [(1, 1, "stored")]
    assert collect_sorted_rows(table.changes(after=0)) == []


def test_compaction_preserves_rows_without_reporting_them_as_changed(spark, tmp_path):
    table = KeyedTable(spark, "rewritten", str(tmp_path), SCHEMA, ["key"])
    for version in range(5):
        merge(table, (0, version, "revised"), (version + 1, 0, None))
    assert collect_sorted_rows(table.read()) == [
        (0, 4, "revised"),
        *((key, 0, None) for key in range(1, 6)),
    ]
    assert collect_sorted_rows(table.changes(after=1).select("key")) == [
        (0,),
        (0,),
        (0,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(table.changes(after=4)) == []


def test_file_count_scales_with_rows_and_single_key_batch_skips_most_data(spark, lake):
    table = lake.keyed_table(
        "notes", SCHEMA, ["key"], summed=["version"], rows_per_file=1_000
    )
    table.merge(
        spark.range(20_000).selectExpr("id AS key", "1 AS version", "'first' AS note")
    )
    batch = spark.createDataFrame([(12_345, 3, "second")], SCHEMA)
    assert len(table.changes(after=-1).inputFiles()) == 20
    assert (
        0 < bytes_to_read(table.entries_near(batch)) < bytes_to_read(table.read()) / 10
    )

    table.merge(batch)
    assert collect_sorted_rows(table.read().filter("version > 1")) == [
        (12_345, 3, "second")
    ]
    assert table.totals() == {"rows": table.read().count(), "version": 20_002}


def test_table_instance_deletes_only_its_own_superseded_runs(spark, lake):
    merge(lake.keyed_table("notes", SCHEMA, ["key"]), (1, 0, "from an earlier job"))
    table = lake.keyed_table("notes", SCHEMA, ["key"], history=1)
    for version in range(1, 6):
        merge(table, (1, version, "revised"))

    assert collect_sorted_rows(lake.keyed_table("notes", SCHEMA, ["key"]).read()) == [
        (1, 5, "revised")
    ]
    assert len(list(Path(lake.root, "merged/notes/log").iterdir())) == 4
    assert ["run=0-" in run_dir for run_dir in table.superseded()] == [True]
    with pytest.raises(ValueError, match="no longer"):
        table.changes(after=2)


def test_merge_is_idempotent_per_commit_number(spark, lake):
    table = lake.keyed_table("totals", "key bigint, total bigint", ["key"])
    batch = spark.sql("SELECT 1L AS key, 5L AS total")
    for commit_no in (0, 0, 3, 3):
        table.merge(batch, combine_by_column(total=operator.add), commit_no)
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_upsert_ratings_batch_returns_merge_metrics(spark, lake):
    table = ratings_table(lake)
    metrics = [
        tuple(
            upsert_ratings_batch(
                table, spark.createDataFrame(ratings, RATINGS.schema)
            ).first()
        )
        for ratings in ([], INITIAL_RATINGS, INCREMENTAL_RATINGS, INCREMENTAL_RATINGS)
    ]
    assert metrics == [
        (0, 0, 0, 0, 0),
        (4, 0, 0, 4, 10),
        (1, 2, 1, 5, 15),
        (0, 0, 4, 5, 15),
    ]


def test_film_totals_recover_from_interruption_between_table_updates(spark, lake):
    totals = FilmTotals(lake)
    batch = spark.createDataFrame(INCREMENTAL_RATINGS, RATINGS.schema)
    totals.apply(spark.createDataFrame(INITIAL_RATINGS, RATINGS.schema))
    initial_totals = totals.read()
    with interrupt_at(FilmTotals, "catch_up"), pytest.raises(Stopped):
        totals.apply(batch)
    restarted = FilmTotals(lake)
    restarted.apply(batch)

    expected = [(1, 3, 3.0, 3, 3.0, 2), (2, 1, 1.0, 1, 1.0, 0), (3, 0, None, 1, 5.0, 0)]
    assert_same_rows(compare_totals(initial_totals, restarted.read()), expected)
