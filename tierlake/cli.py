"""The command line, for ``python -m tierlake`` and for ``spark-submit submit_job.py``.

The exit status is 0 on success, 1 on missing input or any error, and 130 when interrupted.
"""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.accidents import job as accident_job
from tierlake.accidents import queries as accident_queries
from tierlake.airports import job as airport_job
from tierlake.airports import queries as airport_queries
from tierlake.bikes import feeds
from tierlake.bikes import job as bike_job
from tierlake.bikes import queries as bike_queries
from tierlake.bikes import streams as bike_streams
from tierlake.drives import job as drive_job
from tierlake.drives import queries as drive_queries
from tierlake.films import incremental as film_updates
from tierlake.films import job as film_job
from tierlake.films import queries as film_queries
from tierlake.property_sales import intake as property_intake
from tierlake.property_sales import job as property_job
from tierlake.property_sales import queries as property_queries
from tierlake.session import create_session
from tierlake.sources.delimited import filter_well_formed
from tierlake.sources.files import find_input
from tierlake.sources.layers import Lake
from tierlake.sources.shapes import WrongShape
from tierlake.sources.tables import read_parquet
from tierlake.streaming.file_stream import FileStream
from tierlake.taxi import incremental as taxi_updates
from tierlake.taxi import intake as taxi_intake
from tierlake.taxi import job as taxi_job
from tierlake.taxi import queries as taxi_queries

logger = logging.getLogger(__name__)

SUCCEEDED, FAILED, INTERRUPTED = 0, 1, 130


def _merge_ratings(input_dir: str, lake: Lake) -> DataFrame:
    """Upsert the CSV input ``ratings`` into the cleaned ratings and update the per-film totals."""
    totals = film_updates.FilmTotals(lake)
    batch = filter_well_formed(film_job.read_ratings(lake.spark, input_dir))
    upsert_result = film_updates.upsert_ratings_batch(totals.ratings, batch)
    totals.catch_up()
    return upsert_result


def _append_trips(input_dir: str, lake: Lake) -> DataFrame:
    """Append the months in the ``taxi_trips`` input that have not been loaded yet."""
    history = taxi_updates.TripHistory(lake)
    history.load_new(taxi_job.read_trip_files(lake.spark, input_dir))
    return history.loaded_deliveries()


def _stream_taxi_revenue(source: FileStream, lake: Lake) -> DataFrame:
    """Update each borough's hourly revenue, using the sibling CSV input ``taxi_zones``."""
    zones = taxi_job.read_zones(lake.spark, source.path.rpartition("/")[0])
    return taxi_updates.stream_hourly_revenue(source, zones, lake)


def _stream_bike_alerts(source: FileStream, lake: Lake) -> DataFrame:
    """Raise alerts for empty or full stations, using the station metadata available at startup."""
    existing_polls = read_parquet(lake.spark, feeds.POLLS.schema, source.path)
    return bike_streams.raise_alerts(
        source, feeds.build_station_directory(existing_polls), lake
    )


JOBS = {
    "films": film_job.run,
    "accidents": accident_job.run,
    "taxi": taxi_job.run,
    "property": property_job.run,
    "bikes": bike_job.run,
    "drives": drive_job.run,
    "airports": airport_job.run,
    "taxi-intake": taxi_intake.take_in,
    "property-intake": property_intake.take_in,
    "merge-ratings": _merge_ratings,
    "append-trips": _append_trips,
}

# Maps each stream name to its Parquet input directory and entry point.
STREAMS = {
    "film-totals": ("ratings", film_updates.stream_totals),
    "taxi-revenue": ("taxi_trips", _stream_taxi_revenue),
    "bike-archive": ("bike_feeds", bike_streams.archive_reports),
    "bike-latest": ("bike_feeds", bike_streams.track_latest_status),
    "bike-hourly": ("bike_feeds", bike_streams.track_hourly_availability),
    "bike-alerts": ("bike_feeds", _stream_bike_alerts),
    "bike-closed-hours": ("bike_feeds", bike_streams.publish_closed_hours),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each domain's ``queries`` module, keyed by name."""
    modules = (
        film_queries,
        accident_queries,
        taxi_queries,
        property_queries,
        bike_queries,
        drive_queries,
        airport_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalogue()
        return SUCCEEDED
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierlake").setLevel(logging.INFO)
    try:
        with create_session(f"tierlake {args.name}", dict(args.conf)) as spark:
            # PySpark's SIGINT handler fails when it interrupts a Spark call. Use Python's default
            # handler instead; exiting the session still cancels the running jobs.
            signal.signal(signal.SIGINT, signal.default_int_handler)
            _execute(args, Lake(spark, args.output, args.database)).show()
    except KeyboardInterrupt:
        logger.warning("interrupted")
        return INTERRUPTED
    except (FileNotFoundError, WrongShape) as error:
        logger.error("%s", error)
        return FAILED
    except Exception:
        logger.exception("%s failed", args.name)
        return FAILED
    return SUCCEEDED


def _execute(args: argparse.Namespace, lake: Lake) -> DataFrame:
    if args.command == "run":
        return JOBS[args.name](args.input, lake)
    if args.command == "stream":
        table, stream = STREAMS[args.name]
        path = find_input(lake.spark, args.input, table)
        return stream(FileStream(path, args.files_per_batch, args.interval), lake)
    result = discover_queries()[args.name](lake.spark, args.input)
    return lake.publish(args.name, result, args.order_by)


def _print_catalogue() -> None:
    streams = {name: stream for name, (_, stream) in STREAMS.items()}
    for command, entries in (
        ("run", JOBS),
        ("stream", streams),
        ("query", discover_queries()),
    ):
        for name, function in entries.items():
            print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job, stream and query")

    def add_command(
        name: str, description: str, choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=description)
        subparser.add_argument(
            "name", choices=choices, metavar="NAME", help="see: tierlake list"
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the inputs"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the layers"
        )
        subparser.add_argument(
            "--database", help="the catalogue database for merged tables"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        return subparser

    add_command("run", "run a batch job on raw files", list(JOBS))
    query_parser = add_command(
        "query", "answer one question from raw Parquet tables", list(discover_queries())
    )
    query_parser.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
    stream_parser = add_command(
        "stream", "take in the files that have arrived", list(STREAMS)
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=FileStream.files_per_batch
    )
    stream_parser.add_argument(
        "--interval", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
