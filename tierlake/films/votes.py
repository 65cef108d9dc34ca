"""Per-film rating details, computed so that skewed films do not cause straggler tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit

from tierlake.operators.joins import join_dimension
from tierlake.operators.quantiles import exact_quantiles
from tierlake.operators.sequences import with_window_columns


def with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the film's title and genres to each clean rating; both are null for unmatched films."""
    return join_dimension(ratings, movies, ["movie_id"]).select(
        *ratings.columns, "title", "genres"
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each film's totals, exact median and histogram of ratings rounded up to stars."""
    rating = col("rating")
    star_flags = {f"stars_{n}": (ceil(rating) == n).cast("int") for n in range(1, 6)}
    sums = {"votes": lit(1), "rating_sum": rating, **star_flags}
    return exact_quantiles(
        ratings, ["movie_id"], rating, {"median_rating": 0.5}, sums
    ).select("movie_id", "votes", "rating_sum", "median_rating", *star_flags)


def rating_history(ratings: DataFrame) -> DataFrame:
    """Compute each film's running vote count and mean rating after every vote."""
    history_df = with_window_columns(
        ratings,
        ["movie_id"],
        ["rated_at", "user_id"],
        running={"vote_no": lit(1), "running_sum": col("rating")},
        previous={"previous_at": col("rated_at")},
    )
    return history_df.select(
        "movie_id",
        "user_id",
        "rated_at",
        "rating",
        "vote_no",
        (col("running_sum") / col("vote_no")).alias("running_mean"),
        (col("rated_at") - col("previous_at")).alias("seconds_since_previous"),
    )
