"""Test that count-based salting preserves join results and spreads hot keys across tasks."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_same_rows
from tierlake.llm.corpus import stored
from tierlake.llm.salting import HashSalting
from tierlake.session import configured

ROWS, TASKS = 30_000, 20


@pytest.fixture(scope="module")
def hashed(spark):
    """Return skewed data: one hot key has a third of the rows, and all other keys are rare."""
    return spark.range(ROWS).selectExpr(
        "id", "xxhash64(if(id % 3 = 0, -1, id div 4)) AS key"
    )


@pytest.fixture(scope="module")
def counts(hashed):
    return stored(hashed.groupBy("key").agg(count("*").alias("rows")))


def test_salted_join_matches_plain_join_including_keys_without_counts(hashed, counts):
    right_df = counts.filter("rows > 3 OR key % 2 = 0")
    joined = HashSalting(counts.filter("rows > 2"), "key").join(hashed, right_df)
    assert_same_rows(joined.select("key", "id", "rows"), hashed.join(right_df, "key"))


def test_hot_key_is_split_without_adaptive_execution(spark, hashed, counts):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": TASKS,
    }
    with configured(spark, settings):
        joined = HashSalting(counts, "key").join(hashed, counts)
        partition_sizes = dict(
            joined.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < 2 * ROWS / TASKS


def test_empty_input_returns_empty_result(hashed, counts):
    assert HashSalting(counts.limit(0), "key").join(hashed.limit(0), counts).isEmpty()
