"""Test row validation and deduplication on inputs small enough to verify by hand."""

import numpy as np
import pytest

from tests.support import assert_same_rows
from tierlake.films.cleaning import (
    MOVIES,
    RATINGS,
    VOTE_KEY,
    clean_movies,
    clean_ratings,
    rating_rules,
)
from tierlake.operators.cleaning import cleaning_audit, removal_summary

DIRTY_RATINGS = [
    (1, 1, 4.0, 10),
    (1, 1, 3.0, 20),
    (2, 1, 5.1, 0),
    (3, 1, 4.0, 0),
    (None, 1, 4.0, 5),
    (4, 1, float("nan"), 5),
]


def votes(spark, rows):
    return spark.createDataFrame(rows, RATINGS.schema)


def test_keeps_only_in_range_ratings_with_positive_timestamps(spark):
    ratings = [0.4, 0.5, 5.0, 5.1, float("nan"), None]
    raw = [(user_id, 1, rating, 1) for user_id, rating in enumerate(ratings)]
    raw += [(9, movie_id, 3.0, ts) for movie_id, ts in enumerate([-1, 0, None])]
    assert_same_rows(clean_ratings(votes(spark, raw)), [(1, 1, 0.5, 1), (2, 1, 5.0, 1)])


def test_dedup_keeps_latest_then_highest_rating_at_any_timestamp_magnitude(spark):
    next_float = float(np.nextafter(np.float32(0.5), np.float32(1)))
    timestamps = [
        2,
        1_700_000_000,
        2**36 - 1,
        2**36,
        2**36 + 1,
        1_700_000_000_000,
        2**63 - 1,
    ]
    raw = [
        (user_id, 1, *vote)
        for user_id, ts in enumerate(timestamps)
        for vote in [(0.5, ts), (next_float, ts), (0.5, ts), (5.0, ts - 1), (9.0, ts)]
    ]
    clean = clean_ratings(votes(spark, raw))
    assert_same_rows(
        clean, [(user_id, 1, next_float, ts) for user_id, ts in enumerate(timestamps)]
    )
    assert_same_rows(clean_ratings(clean), clean)


def test_dedup_keeps_complete_movie_over_incomplete_duplicates(spark):
    raw = [
        (1, None, "a"),
        (1, "", "a"),
        (1, "B", "a"),
        (1, "A", "z"),
        (2, "C", ""),
        (3, " ", "a"),
    ]
    clean = clean_movies(spark.createDataFrame(raw, MOVIES.schema))
    assert_same_rows(clean, [(1, "A", "z"), (3, " ", "a")])


@pytest.mark.parametrize(
    "raw, expected",
    [(DIRTY_RATINGS, (6, 2, 1, 1, 1, 1, 83.33)), ([], (0, 0, 0, 0, 0, 0, 0.0))],
)
def test_audit_counts_removed_rows_by_first_failed_rule(spark, raw, expected):
    audit = cleaning_audit(votes(spark, raw), rating_rules(), VOTE_KEY).first()
    assert tuple(audit) == expected
    assert (
        removal_summary(votes(spark, raw), rating_rules(), audit.clean_rows)
        == audit.asDict()
    )
