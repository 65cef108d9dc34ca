"""Film ETL job: load raw CSV files into the silver layer and publish three rankings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tierlake.films import rankings
from tierlake.films.cleaning import (
    MOVIES,
    RATINGS,
    clean_movies,
    clean_ratings,
    movie_rules,
    rating_rules,
    rating_year,
)
from tierlake.operators.cleaning import removal_summary
from tierlake.plans.execution import run_concurrently
from tierlake.sources.delimited import (
    FREE_TEXT_CSV,
    csv_rules,
    read_csv,
    filter_well_formed,
)
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake


def read_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``ratings`` CSV input."""
    return read_csv(spark, find_input(spark, input_dir, RATINGS.name), RATINGS.schema)


def read_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``movies`` CSV input, whose quoted titles may contain any character."""
    return read_csv(
        spark, find_input(spark, input_dir, MOVIES.name), MOVIES.schema, FREE_TEXT_CSV
    )


def store_ratings(raw: DataFrame, lake: Lake) -> DataFrame:
    """Clean raw ratings and write them to the silver layer, partitioned by rating year."""
    ratings = clean_ratings(raw).withColumn("rating_year", rating_year())
    return lake.store(RATINGS.name, ratings, partition_by=["rating_year"])


def store_movies(raw: DataFrame, lake: Lake) -> DataFrame:
    """Clean raw movies and write them to the silver layer."""
    return lake.store(MOVIES.name, clean_movies(raw))


def load_ratings(input_dir: str, lake: Lake) -> DataFrame:
    """Load only the ratings from CSV into the silver layer."""
    return store_ratings(filter_well_formed(read_ratings(lake.spark, input_dir)), lake)


def load_movies(input_dir: str, lake: Lake) -> DataFrame:
    """Load only the movies from CSV into the silver layer."""
    return store_movies(filter_well_formed(read_movies(lake.spark, input_dir)), lake)


def publish_best_rated(summary: DataFrame, movies: DataFrame, lake: Lake) -> DataFrame:
    """Publish films that meet the minimum vote count, ordered by descending mean rating."""
    order_by = [desc("mean_rating"), desc("votes"), "movie_id"]
    return lake.publish(
        "best_rated_films", rankings.best_rated(summary, movies), order_by
    )


def publish_statistics(summary: DataFrame, movies: DataFrame, lake: Lake) -> DataFrame:
    """Publish statistics for every rated film, ordered by descending popularity."""
    order_by = [desc("popularity"), "movie_id"]
    return lake.publish(
        "film_statistics", rankings.statistics(summary, movies), order_by
    )


def publish_top_per_genre(
    summary: DataFrame, movies: DataFrame, lake: Lake
) -> DataFrame:
    """Publish the top films per genre as a single file per format."""
    top_films = rankings.top_per_genre(summary, movies)
    return lake.publish(
        "top_films_per_genre", top_films, ["genre", "genre_rank"], single_file=True
    )


def run(input_dir: str, lake: Lake) -> DataFrame:
    """Clean ``ratings`` and ``movies``, publish three rankings and return all row counts.

    Malformed records are retained in the bronze layer. The ``cleaning`` report lists the number of
    dropped rows by reason.
    """
    spark = lake.spark
    rating_records = read_ratings(spark, input_dir)
    movie_records = read_movies(spark, input_dir)

    def ingest(name, records, store_fn, rules) -> tuple[DataFrame, dict]:
        bronze_df = lake.land(name, records)
        silver_df = store_fn(filter_well_formed(bronze_df), lake)
        return silver_df, removal_summary(
            bronze_df, {**csv_rules(), **rules}, silver_df.count()
        )

    ingested = run_concurrently(
        spark,
        {
            "ratings": lambda: ingest(
                RATINGS.name, rating_records, store_ratings, rating_rules()
            ),
            "movies": lambda: ingest(
                MOVIES.name, movie_records, store_movies, movie_rules()
            ),
        },
    )
    silver_tables = {name: df for name, (df, _) in ingested.items()}
    cleaning_metrics = {name: metrics for name, (_, metrics) in ingested.items()}
    lake.report("cleaning", cleaning_metrics)

    summary = lake.store(
        "film_summary", rankings.summarize_films(silver_tables["ratings"])
    )

    def publish_and_count(publish_fn) -> int:
        return publish_fn(summary, silver_tables["movies"], lake).count()

    published_counts = run_concurrently(
        spark,
        {
            "best_rated_films": partial(publish_and_count, publish_best_rated),
            "film_statistics": partial(publish_and_count, publish_statistics),
            "top_films_per_genre": partial(publish_and_count, publish_top_per_genre),
        },
    )
    row_counts = {
        **{
            f"raw_{name}": metrics["raw_rows"]
            for name, metrics in cleaning_metrics.items()
        },
        **{
            f"silver_{name}": metrics["clean_rows"]
            for name, metrics in cleaning_metrics.items()
        },
        **published_counts,
    }
    return lake.report_row_counts(row_counts)
