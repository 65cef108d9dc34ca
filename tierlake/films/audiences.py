"""Rating aggregations by genre, release decade and user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    mode,
    posexplode_outer,
    stddev_samp,
    when,
)

from tierlake.films.cleaning import UNKNOWN_YEAR, genre_list, rating_year, release_year
from tierlake.films.rankings import summarize_films
from tierlake.functions.numeric import sum_or_zero
from tierlake.functions.periods import lag_by_period
from tierlake.operators.joins import join_dimension
from tierlake.operators.ranking import rank_by_largest

# 2^14 registers per sketch give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute film, vote and exact distinct user counts, mean rating and vote share per genre."""
    summary = summarize_films(ratings)
    totals = (
        summary.join(_explode_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("films"),
            F.sum("votes").alias("votes"),
            (F.sum("rating_sum") / F.sum("votes")).alias("mean_rating"),
        )
    )
    user_counts = (
        _with_genre_list(ratings.select("user_id", "movie_id"), movies, "inner")
        .select("user_id", explode("genre_list").alias("genre"))
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("distinct_users"))
    )
    total_votes = ratings.agg(count("*")).scalar()
    return totals.join(user_counts, "genre").select(
        "genre",
        "films",
        "votes",
        "distinct_users",
        "mean_rating",
        (col("votes") / total_votes).alias("vote_share"),
    )


def genre_yearly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute votes, mean rating, year-over-year vote change and rank per genre and year."""
    per_film = (
        _with_known_year(ratings)
        .groupBy("movie_id", "rating_year")
        .agg(count("*").alias("votes"), F.sum("rating").alias("rating_sum"))
    )
    per_genre = (
        per_film.join(_explode_genres(movies), "movie_id")
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("votes").alias("votes"),
            (F.sum("rating_sum") / F.sum("votes")).alias("mean_rating"),
        )
    )
    previous_year_votes = lag_by_period("votes", ["genre"], col("rating_year"))
    return per_genre.withColumns(
        {
            "votes_change": col("votes") - previous_year_votes,
            "genre_rank": rank_by_largest("votes", ["rating_year"]),
        }
    )


def estimated_genre_audience(votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the distinct user count per genre and year.

    HyperLogLog sketches ignore duplicates, so ``votes`` must be valid but need not be deduplicated.
    Sketches are built per film and year and then merged, to avoid joining or exploding the votes.
    """
    sketches = (
        _with_known_year(votes)
        .groupBy("movie_id", "rating_year")
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))
    )
    return (
        sketches.join(_explode_genres(movies), "movie_id")
        .groupBy("genre", "rating_year")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"))
    )


def by_release_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate films, votes and mean rating by release decade (-1 for titles without a year)."""
    decade = coalesce((floor(release_year() / 10) * 10).cast("int"), lit(UNKNOWN_YEAR))
    return (
        movies.select("movie_id", decade.alias("release_decade"))
        .join(summarize_films(ratings), "movie_id", "left")
        .groupBy("release_decade")
        .agg(
            count("*").alias("films"),
            count("votes").alias("rated_films"),
            sum_or_zero("votes").alias("votes"),
            (F.sum("rating_sum") / F.sum("votes")).alias("mean_rating"),
        )
    )


def user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating statistics, first and last timestamps and most-rated genre."""
    exploded = _with_genre_list(ratings, movies, "left").select(
        *ratings.columns, posexplode_outer("genre_list").alias("position", "genre")
    )
    # Exploding repeats each vote per genre, so use only its first row to avoid double counting.
    deduplicated_rating = when(coalesce("position", lit(0)) == 0, col("rating"))
    return exploded.groupBy("user_id").agg(
        count(deduplicated_rating).alias("votes"),
        avg(deduplicated_rating).alias("mean_rating"),
        stddev_samp(deduplicated_rating).alias("stddev_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        mode("genre", deterministic=True).alias("favourite_genre"),
    )


def _with_known_year(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rating_year", rating_year()).filter(
        col("rating_year") != UNKNOWN_YEAR
    )


def _explode_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", explode(genre_list()).alias("genre"))


def _with_genre_list(ratings: DataFrame, movies: DataFrame, how: str) -> DataFrame:
    genres = movies.select("movie_id", genre_list().alias("genre_list"))
    return join_dimension(ratings, genres, ["movie_id"], how)
