"""Test that skew-aware operators split hot keys and match their built-in Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, percentile, zeroifnull

from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from tierlake.operators.joins import join_dimension, salted_join
from tierlake.operators.quantiles import exact_quantiles
from tierlake.operators.sequences import with_window_columns, slice_groups
from tierlake.operators.skew import Salting, heavy_hitters, deterministic_sample
from tierlake.plans.lineage import materialize
from tierlake.session import configured

ROWS, HOT_KEY = 9_000, 7


@pytest.fixture(scope="module")
def facts(spark):
    """Return skewed facts: a third each on one hot key, the null key and many low-volume keys."""
    key = f"CASE id % 3 WHEN 0 THEN {HOT_KEY} WHEN 1 THEN 100 + id % 500 END AS key"
    value = "CASE WHEN id % 11 > 0 THEN pmod(hash(id), 1000) END AS value"
    return materialize(spark.range(ROWS).selectExpr("id", key, value))


@pytest.fixture(scope="module")
def dimension(spark):
    return materialize(
        spark.range(400).selectExpr("id AS key", "concat('name ', id) AS name")
    )


def max_group_size(df, *keys: str) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    assert_same_rows(
        salted_join(facts, dimension, ["key"], how), facts.join(dimension, "key", how)
    )


def test_salted_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="salted join"):
        salted_join(facts, dimension, ["key"], "full")


def test_salting_splits_hot_keys_and_replicates_only_their_dimension_rows(
    facts, dimension
):
    salting = Salting(facts, ["key"])
    replicated_keys = (
        salting.replicate(dimension).filter("salt > 0").select("key").distinct()
    )
    assert max_group_size(salting.spread(), "key", "salt") < ROWS / 50
    assert collect_sorted_rows(replicated_keys) == [(HOT_KEY,)]


def test_join_dimension_broadcasts_only_within_threshold(spark, facts, dimension):
    assert "salt" not in physical_plan(join_dimension(facts, dimension, ["key"]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        plan = physical_plan(join_dimension(facts, dimension, ["key"]))
    assert "SortMergeJoin" in plan and "salt" in plan


def test_deterministic_sample_is_independent_of_partitioning(facts):
    sample = collect_sorted_rows(deterministic_sample(facts, 20))
    assert len(sample) == 20 and set(sample) <= set(collect_sorted_rows(facts))
    assert collect_sorted_rows(deterministic_sample(facts.repartition(7), 20)) == sample


def test_sliced_windows_match_builtin_windows(facts):
    value = col("value")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("value", "id")
    actual = with_window_columns(
        facts,
        ["key"],
        ["value", "id"],
        running={"so_far": value},
        overall={"total": value},
        previous={"before": value},
    )
    value_sum = F.sum(zeroifnull(value))
    expected = facts.select(
        "*",
        value_sum.over(ordered_window),
        value_sum.over(key_window),
        lag(value).over(ordered_window),
    )
    assert_same_rows(actual, expected)


def test_slices_are_smaller_than_average_shuffle_partition(spark, facts):
    with configured(spark, {"spark.sql.shuffle.partitions": 20}):
        sliced = slice_groups(facts, ["key"], ["id"])
    assert max_group_size(sliced, "key", "_slice") < ROWS / 20


def test_exact_quantiles_match_builtin_percentile(facts):
    quantiles = {"least": 0.0, "first": 0.25, "median": 0.5, "tail": 0.99, "most": 1.0}
    expected = facts.groupBy("key").agg(
        *(percentile("value", p) for p in quantiles.values())
    )
    assert_same_rows(exact_quantiles(facts, ["key"], col("value"), quantiles), expected)


def test_heavy_hitters_are_counted_exactly(facts):
    assert collect_sorted_rows(heavy_hitters(facts, "key", 0.01)) == [
        (HOT_KEY, ROWS // 3, 2 * ROWS // 3)
    ]


def test_heavy_hitters_error_is_bounded_when_cardinality_exceeds_sketch_capacity(spark):
    values = spark.range(200_000).selectExpr("if(id % 100 = 0, -1, id) AS key")
    [(key, estimate, total)] = heavy_hitters(values, "key", 0.01).collect()
    assert (key, total) == (-1, 200_000) and 2_000 <= estimate < 2_200
