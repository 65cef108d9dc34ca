"""Generators for small raw tables with boundary values, ties, nulls and duplicates.

All data is synthetic, and much of the text and JSON is intentionally malformed.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from tierlake.bikes.feeds import POLLS

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_IDS = [0, -7, 2**31, 2**32 + 1, 2**53 + 1, 2**63 - 1]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "-",
    " n/A ",
    "(None)",
    "\tplain\t",
    "plain",
    "Plain ",
    "007",
    'say "hi", twice; or ""not""',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "old\rmac",
    "windows\r\nline",
    "#hash",
    "null",
    "élan \x85\xa0ÿ",
    "œuvre 日本 🎞",
    "～",
    "long " * 2_000,
]


def _sample_rows(rng: Random, count: int, *column_values: list) -> list[tuple]:
    return [tuple(map(rng.choice, column_values)) for _ in range(count)]


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(2**40 + i, *row) for i, row in enumerate(rows)]


def _generate_ids(count: int) -> list[int]:
    return [2**40 + i for i in range(count)]


def _generate_ratings(rng: Random) -> list[tuple]:
    user_ids = [None, *EDGE_CASE_IDS, *range(1, 70)]
    movie_ids = [None, *EDGE_CASE_IDS, *range(1, 40), *[1] * 20]
    valid_ratings = [0.5, 0.75, 1.0, 2.5, 3.0, 3.3, 4.0, 4.5, 5.0]
    ratings = [None, NAN, INFINITY, -1.0, 0.4, 5.1, *valid_ratings * 3]
    year_starts = [1_640_995_200, 1_672_531_200, 1_704_067_200, 4_102_444_800]
    timestamps = [
        None,
        -1,
        0,
        1,
        1_700_000_000_000,
        2**63 - 1,
        *year_starts,
        *(t - 1 for t in year_starts),
    ]
    rare_movie_rows = [(user_id, 100 + user_id, 5.0, 1) for user_id in range(1, 5)]
    return [
        (1, 1, 4.0, 1_700_000_000),
        *rare_movie_rows,
        *_sample_rows(rng, 4_000, user_ids, movie_ids, ratings, timestamps),
    ]


def _generate_movies(rng: Random) -> list[tuple]:
    titles_with_year = ["A (1999)", "A (2000)  ", "B (1985) x", "(0007)", "C (19999)"]
    titles_with_year += ["D (1990)\n", "E (١٩٩٠)"]
    genres = [
        None,
        "",
        "|",
        "a",
        "A",
        "a|a",
        "a||b",
        "b| a",
        "é|🎞|～",
        "(none)",
        "b|c|d",
    ]
    return _sample_rows(
        rng,
        70,
        [None, *EDGE_CASE_IDS, *range(1, 30), 101, 999],
        EDGE_CASE_TEXTS + titles_with_year * 3,
        genres,
    )


def _generate_accidents(rng: Random) -> list[tuple]:
    boundaries = [datetime(2005, 1, 1), datetime(2031, 1, 1), datetime(2024, 1, 1)]
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2021, 3, 28, 2, 30),
    ]
    timestamps += [
        *boundaries,
        *(boundary - timedelta(microseconds=1) for boundary in boundaries),
    ]
    coordinates = [None, "", "0", "-0,0", "48,5", "-2.25", "90", "90.01", "180"]
    coordinates += ["1e1", " 4", "4.", "4\n", *["48,5", "-2.25"] * 4]
    codes = [None, -1, 0, 1, 2, 99]
    departments = [None, "", "09", "9", "2A", "2a", "971"]
    return _with_row_ids(
        _sample_rows(
            rng,
            200,
            timestamps,
            departments,
            EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS,
            coordinates,
            coordinates,
            codes,
            codes,
        )
    )


def _generate_sites(rng: Random) -> list[tuple]:
    codes = [None, -1, 0, 1, 4]
    speed_limits = [None, -1, 0, 1, 50, 130, 131]
    return _sample_rows(
        rng, 250, _generate_ids(210), codes, EDGE_CASE_TEXTS, codes, codes, speed_limits
    )


def _generate_vehicles(rng: Random) -> list[tuple]:
    codes = [None, -1, 1, 4, 6]
    accident_ids = [*_generate_ids(205)[10:], *_generate_ids(3) * 5]
    return _with_row_ids(
        [
            (accident_id, *_sample_rows(rng, 1, codes, codes)[0])
            for accident_id in accident_ids
        ]
    )


def _generate_persons(rng: Random) -> list[tuple]:
    codes = [None, -1, 0, 1, 2]
    severities = [None, -1, 0, 1, 2, 3, 4, 5]
    birth_years = [None, -(2**31), 0, 1913, 1914, 1990, 2024, 2025, 2**31 - 1]
    rows = _sample_rows(
        rng,
        600,
        _generate_ids(210) + _generate_ids(1) * 100,
        codes,
        severities,
        codes,
        birth_years,
        codes,
    )
    return _with_row_ids(
        [
            (
                accident_id,
                rng.choice([None, accident_id, accident_id - 10, accident_id - 10]),
                *rest,
            )
            for accident_id, *rest in rows
        ]
    )


def _generate_trips(rng: Random) -> list[tuple]:
    months = [date(2024, 3, 1), date(2024, 12, 1), date(2025, 1, 1), date(2025, 5, 1)]
    pickups = [
        datetime(1969, 12, 31, 23, 30),
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
    ]
    pickups += [
        datetime(2024, 3, day, hour, 30) for day in (1, 9, 10) for hour in (1, 2)
    ]
    pickups += [
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 5, 1),
        datetime(2500, 1, 1),
    ]
    durations = [-60, 0, 1e-6, 600, 600, 3_600, 90_000]
    miles = [None, NAN, INFINITY, -1.0, 500.01, 0.0, 500.0, *[0.99, 1.0, 1.5] * 5]
    zone_ids = [None, 99, 2**40, *range(1, 9)]
    typical_amounts = ["0.1", "0.3", "0.7", "1.6"] * 3
    amounts = [None, *map(Decimal, ["-0.01", "0", "99999999.99", *typical_amounts])]
    services = ["yellow", "", "a/b=c"]
    counts = [None, 0, 1]
    rows = _sample_rows(
        rng,
        1_500,
        months,
        services,
        pickups,
        durations,
        counts,
        miles,
        zone_ids,
        zone_ids,
    )
    return [
        (
            month,
            service,
            rng.choice([pickup] * 9 + [None]),
            pickup + timedelta(seconds=duration),
        )
        + (*rest, 1, *rng.choices(amounts, k=4))
        for month, service, pickup, duration, *rest in rows
    ]


def _generate_zones(rng: Random) -> list[tuple]:
    boroughs = [None, "", "unknown", " East ", "West", "West", "West", "West", 'a, "b"']
    names = [None, *EDGE_CASE_TEXTS[2:]]
    zone_ids = [*range(1, 9), 2**40]
    return [
        (zone_id, borough, rng.choice(names))
        for zone_id, borough in zip(zone_ids, boroughs)
    ]


def _generate_polls(rng: Random) -> list[tuple]:
    def sample_entry(**choices: list) -> dict:
        return {
            field: rng.choice(choices[field])
            for field in choices
            if rng.random() < 0.95
        }

    invalid_values = [None, -1, 1.5, "3", True, {"x": [1]}, [2], 2**70]
    station_ids = [0, 1, 1, 1, 2, 2**62] * 8 + invalid_values
    counts = [0, 0, 1, 5, 9] * 8 + invalid_values
    noon_epoch = 1_741_780_800
    timestamps = [
        0,
        2**62,
        *[noon_epoch + offset for offset in (-7_200, -1, 0, 59, 3_599, 3_600)] * 8,
        *invalid_values,
    ]

    def make_station_status() -> dict:
        bike_types = [{"mechanical": 1, "ebike": 2}, {"ebike": "x", "mechanical": 3}]
        bike_types += [{}, None, 4, "", []]
        return sample_entry(
            station_id=station_ids,
            bike_types=bike_types,
            num_bikes_available=counts,
            num_docks_available=counts,
            is_renting=[0, 1, False],
            last_reported=timestamps,
            Station_ID=[77],
        )

    def make_station_information() -> dict:
        coordinates = [None, 48.5, 2, "north"]
        return sample_entry(
            station_id=station_ids[1:],
            name=EDGE_CASE_TEXTS[:-1],
            lat=coordinates,
            lon=coordinates,
            capacity=counts,
        )

    def make_payload(make_entry) -> str:
        entries = [make_entry() for _ in range(rng.randrange(8))]
        entries += rng.choice([[], [], [], [None], [7, "text", [1], make_entry()]])
        indent = rng.choice([None, 1])
        return json.dumps({"ttl": 60, "data": {"stations": entries}}, indent=indent)

    polls = []
    for feed, make_entry in (
        ("station_status", make_station_status),
        ("station_information", make_station_information),
    ):
        valid_json = json.dumps(
            {"data": {"stations": [make_entry() for _ in range(5)]}}
        )
        malformed = [
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            "<html>",
            "{}",
            '{"data":5}',
            f"[{valid_json}]",
        ]
        malformed += [
            valid_json[:-1],
            valid_json[:90],
            valid_json + "}",
            valid_json + "]",
            valid_json + " x",
            valid_json + valid_json,
        ]
        malformed += [
            f"{valid_json},{valid_json}",
            valid_json.replace('"', "'"),
            valid_json.replace("data", "Data"),
        ]
        malformed += [
            '{"data":{"stations":null}}',
            '{"data":{"stations":{}}}',
            f" {valid_json}\n",
        ]
        polls += [
            (feed, body)
            for body in [make_payload(make_entry) for _ in range(80)] + malformed
        ]
    polls += [("Station_Status", make_payload(make_station_status)), ("", "{")]
    fetch_times = [datetime(2025, 3, 12, hour) for hour in (11, 12, 13, 14)]
    return _with_row_ids([(rng.choice(fetch_times), *poll) for poll in polls])


def _generate_readings(rng: Random) -> list[tuple]:
    dates = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 29)]
    dates += [date(2024, 7, 1), date(2024, 7, 2), date(2024, 10, 5), date(2025, 1, 31)]
    serials = ["a", "A", "a ", "", *"bcdefghij"]
    models = ["X", "x", ""]
    sectors = [None, -1, 0, 1, 8, 2**62]
    temperatures = [None, -4, 0, 1, 37, 100, 101, 255]
    failures = [0, 0, 0, 0, 1, 2, -1]
    hours = [None, -1, 0, 8_759, 8_760, 50_000]
    rows = _sample_rows(
        rng,
        300,
        serials,
        dates,
        models,
        [None, -1],
        failures,
        sectors,
        hours,
        temperatures,
    )
    return rows + _sample_rows(
        rng, 30, ["y", "z"], dates, models, [None], [0], sectors, hours, temperatures
    )


def _generate_routes(rng: Random) -> list[tuple]:
    airport_ids = [None, *EDGE_CASE_IDS, *range(1, 20), *[1] * 8]
    chain_edges = [
        (1, 100),
        *((airport_id, airport_id + 1) for airport_id in range(100, 115)),
    ]
    unreachable_edges = [
        (200, 201),
        (201, 200),
        (302, 301),
        (302, 300),
        (400, 400),
        (500, 1),
    ]
    edges = (
        _sample_rows(rng, 70, airport_ids, airport_ids)
        + chain_edges
        + unreachable_edges
    )
    return [
        (rng.choice([None, 1, 2, 3, 4]), *edge, None, 0, None) for edge in edges * 2
    ]


def _generate_airports(rng: Random) -> list[tuple]:
    latitudes = [None, NAN, 90.5, 0.0, *[0.0, 89.0, -33.9, 48.5] * 3]
    longitudes = [None, NAN, -181.0, *[0.0, 179.5, -179.0, 2.4] * 3]
    countries = [None, "", "Land", "LAND", "Other"]
    return [
        (
            airport_id,
            *_sample_rows(rng, 1, EDGE_CASE_TEXTS, countries, latitudes, longitudes)[0],
        )
        for airport_id in [*EDGE_CASE_IDS, *range(1, 17), 200, 999]
    ]


def _generate_airlines(rng: Random) -> list[tuple]:
    return [(1, 'Air "One", Ltd. '), (2, ""), (3, 'Air "One", Ltd. '), (9, None)]
