"""Benchmarks of Spark tuning options on the ratings data.

Each benchmark varies one factor and returns control totals with its measurements to verify that the
results are unchanged. Pass materialized tables to exclude cleaning from the timings.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from tierlake.films.cleaning import clean_ratings
from tierlake.films.incremental import ratings_table
from tierlake.films.job import store_ratings
from tierlake.films.rankings import summarize_films, vote_counts
from tierlake.functions.numeric import safe_ratio, sum_or_zero
from tierlake.operators.joins import salted_join
from tierlake.operators.skew import Salting
from tierlake.plans.execution import compare_timings, timed
from tierlake.plans.inspection import bytes_to_read, fits_broadcast
from tierlake.plans.lineage import checkpoint
from tierlake.session import configured, shuffle_partitions
from tierlake.sources.layers import Lake
from tierlake.sources.tables import create_small_dataframe


def benchmark_join_strategies(
    ratings: DataFrame, movies: DataFrame, repeats: int = 1
) -> DataFrame:
    """Benchmark sort-merge, salted and broadcast joins of ratings to movies.

    If ``movies`` is too large to broadcast, that row is marked ``skipped`` and has null metrics.
    """
    joins = {
        "sort_merge": ratings.join(movies.hint("merge"), "movie_id", "left"),
        "salted": salted_join(ratings, movies, ["movie_id"]),
    }
    if fits_broadcast(movies):
        joins["broadcast"] = ratings.join(broadcast(movies), "movie_id", "left")

    def compute_control_totals(joined: DataFrame) -> Row:
        return joined.agg(count("*"), count("title"), sum_or_zero("rating")).first()

    trials = {
        name: partial(compute_control_totals, joined) for name, joined in joins.items()
    }
    timings = compare_timings(trials, repeats)
    results = [(name, *totals, seconds, False) for name, totals, seconds in timings]
    if "broadcast" not in joins:
        results.append(("broadcast", None, None, None, None, True))
    return create_small_dataframe(
        ratings.sparkSession,
        results,
        "strategy string, row_count bigint, titled_rows bigint, rating_sum double, seconds double,"
        " skipped boolean",
    )


def benchmark_shuffle_partitions(
    ratings: DataFrame, partition_counts: Sequence[int] | None = None, repeats: int = 1
) -> DataFrame:
    """Benchmark sorted vote counts per film by shuffle partition count, with and without AQE.

    Partition counts default to a range around the session setting. ``result_partitions`` shows how
    far Spark coalesced them. Results are checkpointed because a count would let Spark skip the sort.
    """
    spark = ratings.sparkSession
    baseline = shuffle_partitions(spark)
    partition_counts = partition_counts or sorted(
        {max(1, baseline // 4), baseline, 2 * baseline, 4 * baseline}
    )

    def count_votes(num_partitions: int, adaptive: bool) -> DataFrame:
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": adaptive,
        }
        with configured(spark, settings):
            return checkpoint(vote_counts(summarize_films(ratings)))

    def compute_control_totals(counts: DataFrame) -> Row:
        with_partition_id = counts.withColumn("partition", spark_partition_id())
        return with_partition_id.agg(
            count("*"), sum_or_zero("votes"), count_distinct("partition")
        ).first()

    trials = {
        (num_partitions, adaptive): partial(count_votes, num_partitions, adaptive)
        for num_partitions in partition_counts
        for adaptive in (True, False)
    }
    return create_small_dataframe(
        spark,
        [
            (*config, *compute_control_totals(counts), seconds)
            for config, counts, seconds in compare_timings(trials, repeats)
        ],
        "shuffle_partitions int, adaptive boolean, films bigint, votes bigint,"
        " result_partitions bigint, seconds double",
    )


def benchmark_caching(ratings: DataFrame, repeats: int = 1) -> DataFrame:
    """Benchmark three queries on the same input, with and without caching.

    The cached timing includes populating the cache, which often costs more than rereading Parquet.
    """

    def run_queries() -> tuple:
        film_count = ratings.select("movie_id").distinct().count()
        user_count = ratings.select("user_id").distinct().count()
        return film_count, user_count, ratings.agg(sum_or_zero("rating")).first()[0]

    def run_queries_cached() -> tuple:
        ratings.persist()
        try:
            return run_queries()
        finally:
            ratings.unpersist(blocking=True)

    timings = compare_timings({False: run_queries, True: run_queries_cached}, repeats)
    return create_small_dataframe(
        ratings.sparkSession,
        [(cached, *totals, seconds) for cached, totals, seconds in timings],
        "cached boolean, films bigint, users bigint, rating_sum double, seconds double",
    )


def benchmark_merge_vs_rewrite(
    history: DataFrame, batch: DataFrame, lake: Lake
) -> DataFrame:
    """Benchmark merging a batch of raw ratings against a full table rewrite."""
    table = ratings_table(lake)
    table.merge(clean_ratings(history))
    previous_commit = table.last_commit()
    _, merge_seconds = timed(partial(table.merge, clean_ratings(batch)))
    rewritten, rewrite_seconds = timed(
        partial(store_ratings, history.unionByName(batch), lake)
    )

    def collect_metrics(table_df: DataFrame, written_df: DataFrame) -> tuple:
        return *table_df.agg(count("*"), sum_or_zero("rating")).first(), bytes_to_read(
            written_df
        )

    return create_small_dataframe(
        lake.spark,
        [
            (
                "merge",
                *collect_metrics(table.read(), table.changes(after=previous_commit)),
                merge_seconds,
            ),
            ("rewrite", *collect_metrics(rewritten, rewritten), rewrite_seconds),
        ],
        "method string, table_rows bigint, rating_sum double, bytes_written bigint, seconds double",
    )


def measure_partition_skew(ratings: DataFrame) -> DataFrame:
    """Measure partition skew when shuffling by film, before and after salting hot keys.

    ``imbalance`` is the ratio of the largest partition's row count to the mean, which indicates the
    stage's slowdown due to skew.
    """
    num_partitions = shuffle_partitions(ratings.sparkSession)

    def count_partition_rows(strategy: str, df: DataFrame, *keys: str) -> DataFrame:
        repartitioned = df.select(*keys).repartition(num_partitions, *keys)
        counts = (
            repartitioned.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        return counts.withColumn("shuffle", lit(strategy))

    salted_counts = count_partition_rows(
        "salted", Salting(ratings, ["movie_id"]).spread(), "movie_id", "salt"
    )
    row_counts = count_partition_rows("by_film", ratings, "movie_id").union(
        salted_counts
    )
    return row_counts.groupBy("shuffle").agg(
        lit(num_partitions).alias("tasks"),
        F.sum("count").alias("row_count"),
        F.max("count").alias("fullest_task_rows"),
        safe_ratio(F.max("count") * num_partitions, F.sum("count")).alias("imbalance"),
    )
