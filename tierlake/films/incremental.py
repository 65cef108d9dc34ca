"""Incremental updates to the clean ratings and per-film aggregates."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from tierlake.films.cleaning import RATINGS, VOTE_KEY, clean_ratings
from tierlake.functions.numeric import sum_or_zero
from tierlake.sources.keyed_table import KeyedTable, combine_by_column
from tierlake.sources.layers import Lake
from tierlake.streaming.file_stream import FileStream

# rated_at precedes rating because a merge compares columns from left to right.
_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rated_at bigint, rating float"
_TOTALS_SCHEMA = "movie_id bigint, votes bigint, rating_sum double, last_rated_at bigint, revised_votes bigint"


def ratings_table(lake: Lake) -> KeyedTable:
    """Return the lake's ``clean_ratings`` catalog table."""
    return lake.keyed_table(
        "clean_ratings", _RATINGS_SCHEMA, VOTE_KEY, summed=["rating"]
    )


def upsert_ratings_batch(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Clean and upsert a batch of raw ratings, and return one row of merge metrics.

    New votes are inserted. An existing vote is replaced only by one with a later timestamp, or the
    same timestamp and a higher rating. Late, duplicate and out-of-order batches are therefore safe.
    """
    previous_commit = table.last_commit()
    source_row_count = table.merge(clean_ratings(batch))
    totals = table.totals()
    return table.changes(after=previous_commit).agg(
        count_if(col("previous").isNull()).alias("inserted"),
        count("previous").alias("replaced"),
        (source_row_count - count("*")).alias("ignored"),
        lit(totals["rows"]).cast("bigint").alias("table_rows"),
        lit(totals["rating"]).cast("double").alias("rating_sum"),
    )


class FilmTotals:
    """Persisted per-film aggregates, maintained incrementally from inserted and updated votes.

    The aggregates apply the deltas from each merge into the clean ratings and track the last commit
    processed. Replaying a batch is idempotent. If the job stops between the two table writes, the
    aggregates catch up on the next call.
    """

    def __init__(self, lake: Lake) -> None:
        self.ratings = ratings_table(lake)
        self._totals = lake.keyed_table("film_totals", _TOTALS_SCHEMA, ["movie_id"])

    def apply(self, batch: DataFrame) -> None:
        """Clean and upsert a batch of raw ratings, then update the aggregates."""
        self.ratings.merge(clean_ratings(batch))
        self.catch_up()

    def catch_up(self) -> None:
        """Apply unprocessed changes from the clean ratings to the aggregates."""
        changes = self.ratings.changes(after=self._totals.last_commit())
        deltas = changes.groupBy("movie_id").agg(
            count_if(col("previous").isNull()).alias("votes"),
            (F.sum("rating") - sum_or_zero("previous.rating")).alias("rating_sum"),
            F.max("rated_at").alias("last_rated_at"),
            count("previous").alias("revised_votes"),
        )
        combiner = combine_by_column(
            votes=operator.add,
            rating_sum=operator.add,
            last_rated_at=greatest,
            revised_votes=operator.add,
        )
        self._totals.merge(deltas, combiner, commit_no=self.ratings.last_commit())

    def read(self) -> DataFrame:
        """Return the current aggregates, including the number of revised votes."""
        mean = (col("rating_sum") / col("votes")).alias("mean_rating")
        return self._totals.read().select(
            "movie_id", "votes", mean, "last_rated_at", "revised_votes"
        )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :class:`FilmTotals` snapshots and count the votes revised between them."""
    previous_totals = before.select("movie_id", struct("*").alias("before"))
    return after.join(previous_totals, "movie_id", "left").select(
        "movie_id",
        zeroifnull("before.votes").alias("votes_before"),
        col("before.mean_rating").alias("mean_before"),
        "votes",
        "mean_rating",
        (col("revised_votes") - zeroifnull("before.revised_votes")).alias(
            "revised_votes"
        ),
    )


def stream_totals(source: FileStream, lake: Lake) -> DataFrame:
    """Update the per-film aggregates from a stream of raw ratings and return them."""
    totals = FilmTotals(lake)
    source.for_each_batch(
        source.read(lake.spark, RATINGS.schema),
        lambda batch, _: totals.apply(batch),
        lake.progress_folder("film_totals"),
    )
    return totals.read().drop("revised_votes")
