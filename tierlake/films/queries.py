"""Film queries that run directly on a directory of raw ``ratings`` and ``movies`` tables.

Queries that write intermediate data use a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tierlake.films import audiences, experiments, job, layouts, votes
from tierlake.films.cleaning import (
    MOVIES,
    RATINGS,
    VOTE_KEY,
    clean_movies,
    clean_ratings,
    rating_rules,
)
from tierlake.operators.cleaning import cleaning_audit, filter_valid_rows
from tierlake.operators.profiling import numeric_profile
from tierlake.operators.skew import heavy_hitters, skew_profile
from tierlake.plans.lineage import keeping_only_result, materialize
from tierlake.sources.layers import Lake


def _read_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(RATINGS.read(spark, data_dir))


@keeping_only_result
def _materialize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the clean ratings for queries that read them more than once."""
    return _read_clean_ratings(spark, data_dir)


@keeping_only_result
def _materialize_ratings_without_timestamps(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Materialize the clean ratings without ``rated_at``, which accounts for half their size."""
    return _read_clean_ratings(spark, data_dir).drop("rated_at")


def _read_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_movies(MOVIES.read(spark, data_dir))


def ratings_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings dropped during cleaning, by reason."""
    return cleaning_audit(RATINGS.read(spark, data_dir), rating_rules(), VOTE_KEY)


def ratings_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and summary statistics for each raw ratings column."""
    raw = RATINGS.read(spark, data_dir)
    return numeric_profile(raw, raw.columns)


def ratings_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 films and users by raw row count, compared with the average."""
    return skew_profile(RATINGS.read(spark, data_dir), VOTE_KEY, top=20)


def hot_films_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films with at least 0.5% of the raw rows, using approximate counts."""
    hot_films = heavy_hitters(RATINGS.read(spark, data_dir), "movie_id", share=0.005)
    return hot_films.withColumnRenamed("rows", "approx_rows")


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean rating with its film's title and genres."""
    return votes.with_titles(
        _read_clean_ratings(spark, data_dir), _read_clean_movies(spark, data_dir)
    )


def film_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's totals, exact median and rating histogram."""
    return votes.rating_distribution(_read_clean_ratings(spark, data_dir))


def film_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's running vote count and mean rating after every vote."""
    return votes.rating_history(_materialize_ratings(spark, data_dir))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote count, distinct user count and mean rating per genre."""
    return audiences.genre_popularity(
        _materialize_ratings(spark, data_dir), _read_clean_movies(spark, data_dir)
    )


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend in vote count, mean rating and rank per genre."""
    return audiences.genre_yearly_trend(
        _read_clean_ratings(spark, data_dir), _read_clean_movies(spark, data_dir)
    )


def genre_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per genre and year, including superseded votes."""
    valid_votes = filter_valid_rows(RATINGS.read(spark, data_dir), rating_rules())
    return audiences.estimated_genre_audience(
        valid_votes, _read_clean_movies(spark, data_dir)
    )


def ratings_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films, votes and mean rating by the release decade parsed from the title."""
    return audiences.by_release_decade(
        _read_clean_ratings(spark, data_dir), _read_clean_movies(spark, data_dir)
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating statistics and most-rated genre."""
    return audiences.user_profiles(
        _read_clean_ratings(spark, data_dir), _read_clean_movies(spark, data_dir)
    )


def ratings_partitioned_slice(
    spark: SparkSession, data_dir: str, year: int = 2023, min_rating: float = 4.0
) -> DataFrame:
    """Aggregate one year's votes of at least ``min_rating`` per film, using partition pruning."""
    lake = Lake.scratch(spark)
    partitioned_ratings = job.store_ratings(RATINGS.read(spark, data_dir), lake)
    return layouts.high_votes_in_year(partitioned_ratings, year, min_rating, lake)


def ratings_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and read time of the clean ratings across seven format and codec pairs."""
    return layouts.compare_formats(
        _read_clean_ratings(spark, data_dir), Lake.scratch(spark)
    )


def ratings_layout_by_user(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Write the ratings clustered by user and report the resulting file count per user."""
    stored_ratings = layouts.store_by_user(
        _read_clean_ratings(spark, data_dir), Lake.scratch(spark), files
    )
    return layouts.files_per_user(stored_ratings)


def ratings_join_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each strategy for joining ratings to movies."""
    movies = materialize(_read_clean_movies(spark, data_dir))
    return experiments.benchmark_join_strategies(
        _materialize_ratings(spark, data_dir), movies
    )


def ratings_shuffle_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark vote counts per film by shuffle partition count, with and without AQE."""
    return experiments.benchmark_shuffle_partitions(
        _materialize_ratings(spark, data_dir)
    )


def ratings_cache_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark three queries on the clean ratings, with and without caching."""
    return experiments.benchmark_caching(_materialize_ratings(spark, data_dir))


def ratings_task_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew when shuffling by film, before and after salting."""
    return experiments.measure_partition_skew(
        _read_clean_ratings(spark, data_dir).select(*VOTE_KEY)
    )
