"""Schemas, validation rules and deduplication for the raw film tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract,
    split,
    when,
    year,
)

from tierlake.functions.times import utc_date
from tierlake.operators.cleaning import Rules, deduplicate_by_min, filter_valid_rows
from tierlake.sources.tables import Table

RATINGS = Table(
    "ratings", "user_id bigint, movie_id bigint, rating float, rated_at bigint"
)
MOVIES = Table("movies", "movie_id bigint, title string, genres string")

VOTE_KEY = ("user_id", "movie_id")
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
UNKNOWN_YEAR = -1

# Scaling any 32-bit float from 0.5 up to 8 by this factor gives an exact integer.
_RATING_SCALE_FACTOR = 2**24
_TIMESTAMP_SCALE_FACTOR = 8 * _RATING_SCALE_FACTOR


def rating_rules() -> Rules:
    """Return validation rules requiring an in-range rating, a positive timestamp and both IDs."""
    return {
        "bad_rating": col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        "bad_time": col("rated_at") > 0,
        "missing_id": col("user_id").isNotNull() & col("movie_id").isNotNull(),
    }


def movie_rules() -> Rules:
    """Return validation rules requiring a movie ID and non-empty title and genres."""
    return {
        "missing_id": col("movie_id").isNotNull(),
        "missing_text": (col("title") != "") & (col("genres") != ""),
    }


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Return the latest valid vote per user and film, breaking ties by highest rating.

    Validation runs before deduplication so that a later invalid vote never replaces a valid one.
    """
    grouped = filter_valid_rows(raw, rating_rules()).groupBy(*VOTE_KEY)
    return grouped.agg(
        _latest_rating().alias("rating"), F.max("rated_at").alias("rated_at")
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Deduplicate valid rows by movie ID, keeping the first ordered by title, then genres."""
    return deduplicate_by_min(
        filter_valid_rows(raw, movie_rules()), ["movie_id"], ["title", "genres"]
    )


def rating_year() -> Column:
    """Return a vote's UTC year, or -1 from 2100 onward, which catches millisecond timestamps."""
    return coalesce(year(utc_date(col("rated_at"))), lit(UNKNOWN_YEAR))


def genre_list() -> Column:
    """Split ``genres`` into distinct values, preserving case, whitespace and empty strings."""
    return array_distinct(split("genres", r"\|"))


def release_year() -> Column:
    """Extract the year from a title's trailing ``(YYYY)``, or return null if there is none."""
    return regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def _latest_rating() -> Column:
    """Return the latest rating in a group, breaking ties by highest rating.

    Ordering by a struct would force a sort on both sides of the shuffle. Packing the timestamp and
    rating into one numeric key allows hash aggregation, which halves the runtime. Only far-future
    timestamps whose key would overflow 64 bits fall back to a decimal.
    """

    def latest_by(timestamp: Column) -> Column:
        scaled_rating = (col("rating") * _RATING_SCALE_FACTOR).cast("bigint")
        return max_by("rating", timestamp * _TIMESTAMP_SCALE_FACTOR + scaled_rating)

    rated_at = col("rated_at")
    fits_bigint = rated_at < 2**63 // _TIMESTAMP_SCALE_FACTOR
    decimal_timestamp = when(~fits_bigint, rated_at.cast("decimal(19,0)"))
    return coalesce(
        latest_by(decimal_timestamp), latest_by(when(fits_bigint, rated_at))
    )
