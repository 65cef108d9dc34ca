"""Test that storage layouts and tuning experiments change execution without changing results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import assert_same_rows, report
from tierlake.films import experiments, layouts
from tierlake.films.cleaning import RATINGS, clean_ratings
from tierlake.films.job import store_ratings
from tierlake.plans.lineage import materialize
from tierlake.session import configured
from tierlake.taxi.pushdown import measure_filter_pushdown
from tierlake.taxi.speed import compare_variants


def test_store_by_user_colocates_each_user_in_balanced_files(
    spark, sample_tables, lake
):
    clean = clean_ratings(RATINGS.read(spark, sample_tables))
    users = layouts.files_per_user(layouts.store_by_user(clean, lake, files=5))
    expected = clean.groupBy("user_id").agg(count("*"), F.sum("rating"), lit(1))
    assert_same_rows(users.drop("file_name"), expected)
    users_per_file = users.toPandas().file_name.value_counts()
    assert (
        len(users_per_file) == 5 and users_per_file.max() < 1.2 * users_per_file.mean()
    )


def test_year_filter_prunes_partitions(spark, sample_tables, lake):
    layer = store_ratings(RATINGS.read(spark, sample_tables), lake)
    layouts.high_votes_in_year(layer, 2023, 4.0, lake)
    pruning = report(lake, "pruning")
    assert 0 < pruning["bytes_with_filter"] < pruning["bytes_without_filter"] / 3


def test_salting_reduces_partition_skew(spark):
    skewed = spark.range(30_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id) AS movie_id"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 16}):
        imbalance = dict(
            experiments.measure_partition_skew(skewed)
            .select("shuffle", "imbalance")
            .collect()
        )
    assert imbalance["by_film"] > 5 and imbalance["salted"] < 1.5


def test_merge_matches_full_rewrite_and_writes_fewer_bytes(spark, sample_tables, lake):
    raw = RATINGS.read(spark, sample_tables)
    is_new = col("rated_at") > 1_733_000_000
    costs = experiments.benchmark_merge_vs_rewrite(
        raw.where(~is_new), raw.where(is_new), lake
    )
    merge, rewrite = costs.collect()
    assert_same_rows([merge[1:3]], [rewrite[1:3]])
    assert 0 < merge.bytes_written < rewrite.bytes_written / 3


def test_filter_pushdown_reduces_rows_and_bytes_read(spark, lake):
    trips = spark.range(60_000).selectExpr(
        "make_date(2025, int(id % 3) + 1, 1) AS file_month",
        "cast(id % 125 AS decimal(10,2)) AS fare_amount",
        "cast(id AS decimal(10,2)) AS total_amount",
    )
    full, month, fare, both = measure_filter_pushdown(
        trips, lake, date(2025, 3, 1), 100
    ).collect()
    assert [scan.trips for scan in (full, month, fare, both)] == [
        60_000,
        20_000,
        12_000,
        4_000,
    ]
    assert (full.rows_read, month.rows_read, full.revenue) == (
        60_000,
        20_000,
        sum(range(60_000)),
    )
    assert 12_000 <= fare.rows_read < 20_000 and 4_000 <= both.rows_read < 7_000
    assert (
        0 < month.bytes_read < full.bytes_read / 2
        and 0 < both.bytes_read < fare.bytes_read / 2
    )
