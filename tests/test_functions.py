"""Test column expressions on boundary values and edge cases."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from tierlake.films.cleaning import genre_list, release_year
from tierlake.functions import numeric, periods, text, times

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def check(expression, schema: str, cases: list[tuple]) -> None:
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        results = df.select(expression(*map(col, df.columns))).collect()
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return check


def test_safe_ratio_returns_null_for_zero_denominator(check):
    check(
        numeric.safe_ratio,
        "a int, b int",
        [(1, 4, 0.25), (1, 0, None), (None, 1, None)],
    )


def test_is_finite_rejects_nan_and_infinity(check):
    cases = [(1.0, True), (NAN, False), (-INFINITY, False), (None, None)]
    check(numeric.is_finite, "x double", cases)


def test_clip_preserves_null(check):
    cases = [(0.0, 0.5), (3.0, 3.0), (9.0, 5.0), (None, None)]
    check(lambda x: numeric.clip(x, 0.5, 5.0), "x double", cases)


def test_localized_number_parses_either_decimal_separator(check):
    valid = [("48,5", 48.5), ("-2.25", -2.25), ("7", 7.0)]
    invalid = [
        (value, None) for value in ("", " 4", "4.", "1e3", "4\n", "1,2,3", "NaN", None)
    ]
    check(text.localized_number, "x string", valid + invalid)


def test_trim_to_null_converts_blanks_and_placeholders(check):
    cases = [
        ("  ", None),
        (" N/a ", None),
        ("-", None),
        (" a ", "a"),
        ("\t", "\t"),
        ("--", "--"),
    ]
    check(lambda x: text.trim_to_null(x, ["-", "n/a"]), "x string", cases)


def test_strict_json_rejects_malformed_input_and_trailing_content(check):
    # Synthetic JSON documents, intentionally malformed.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        "{'n': 1}",
        "",
        "<html>",
        None,
    ]
    malformed += ['{"n": 1}],"whole":true} junk', '{"n": 1}],"x":[2', '{"n": 1},{}] x']
    cases = [
        (' {"n": 1, "other": [2]}\n', 1),
        *((document, None) for document in malformed),
    ]
    check(
        lambda x: text.parse_strict_json(x, "struct<n: bigint>")["n"], "x string", cases
    )
    check(
        text.is_json, "x string", [(document, n is not None) for document, n in cases]
    )


def test_epoch_seconds_convert_to_utc_date(check):
    cases = [(0, date(1970, 1, 1)), (1_704_067_199, date(2023, 12, 31))]
    cases += [(1_704_067_200, date(2024, 1, 1)), (-1, None), (2**63 - 1, None)]
    check(times.utc_date, "seconds bigint", cases)


def test_wall_clock_arithmetic_ignores_daylight_saving(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    dst_case = (
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 10, 3, 30, 0, 500_000),
        7_200.5,
    )
    check(times.seconds_between, "a timestamp_ntz, b timestamp_ntz", [dst_case])
    check(
        times.hour_start, "a timestamp_ntz", [(dst_gap_time, datetime(2024, 3, 10, 2))]
    )
    check(
        times.iso_weekday,
        "a timestamp_ntz",
        [(dst_gap_time, 7), (datetime(2024, 3, 11), 1)],
    )
    check(times.epoch_seconds, "a timestamp_ntz", [(dst_gap_time, 1_710_037_800)])
    check(
        lambda x: times.to_utc_timestamp_ntz(x.cast("timestamp")),
        "a long",
        [(1_710_037_800, dst_gap_time)],
    )


def test_lag_returns_null_when_previous_period_is_missing(spark):
    series = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20), ("a", 4, 40)], ["key", "at", "x"]
    )
    windowed = series.select(
        "at",
        periods.lag_by_period("x", ["key"], col("at")),
        periods.running_total("x", ["key"], col("at")),
    )
    assert_same_rows(windowed, [(1, None, 10), (2, 10, 30), (4, None, 70)])


def test_genre_list_deduplicates_without_normalizing(check):
    cases = [("a|b|a", ["a", "b"]), ("a|| A", ["a", "", " A"]), (None, None)]
    check(lambda _: genre_list(), "genres string", cases)


def test_release_year_is_parsed_only_from_title_suffix(check):
    cases = [
        ("A (1999)  ", 1999),
        ("(2001) B", None),
        ("C (99)", None),
        ("D (1990)\n", None),
    ]
    check(lambda _: release_year(), "title string", cases)
