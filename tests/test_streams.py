"""Test that streaming matches batch results despite out-of-order files and batch replays."""

import json
import os
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support import Stopped, collect_sorted_rows
from tierlake.bikes import feeds, streams
from tierlake.bikes.feeds import POLLS
from tierlake.films.incremental import stream_totals
from tierlake.functions.times import hour_start
from tierlake.session import configured
from tierlake.streaming.archive import Archive
from tierlake.streaming.file_stream import FileStream
from tierlake.taxi.analyses import borough_totals
from tierlake.taxi.incremental import stream_hourly_revenue


@pytest.fixture
def source(tmp_path) -> FileStream:
    return FileStream(str(tmp_path / "arrivals"), files_per_batch=1)


@pytest.fixture
def streamed(source, lake):
    """Return a helper that streams a table in three micro-batches, with one restart.

    The query fails after the second batch is written but before it is committed to the checkpoint.
    The third file arrives last but is backdated 90 days, as after a copy that preserves timestamps.
    """
    for_each_batch = FileStream.for_each_batch

    def fail_after_second_batch(self, stream_rows, handle, progress_folder):
        def process_batch(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1:
                raise Stopped

        for_each_batch(self, stream_rows, process_batch, progress_folder)

    def run_with_restart(df, run_stream):
        partitioned_df = (
            df.repartition(3)
            .withColumn("third", spark_partition_id() == 2)
            .checkpoint()
        )
        partitioned_df.filter("NOT third").drop("third").repartition(2).write.parquet(
            source.path
        )
        with patch.object(FileStream, "for_each_batch", fail_after_second_batch):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream(source, lake=lake)
        existing_files = set(Path(source.path).glob("part-*"))
        partitioned_df.filter("third").drop("third").coalesce(1).write.parquet(
            source.path, "append"
        )
        for file in set(Path(source.path).glob("part-*")) - existing_files:
            os.utime(file, (time.time() - 90 * 86_400,) * 2)
        return run_stream(source, lake=lake)

    return run_with_restart


def test_hourly_window_closes_once_and_counts_late_reports_as_dropped(
    spark, source, lake
):
    poll_ids = count()

    def ingest_poll(fetch_minute: int, *reports: tuple[int, int]) -> list[tuple]:
        """Ingest a poll of (minute, bikes) reports and return the published rows."""
        station = {"station_id": 1, "num_docks_available": 1}
        entries = [
            {
                **station,
                "last_reported": 60 * report_minute,
                "num_bikes_available": bikes,
            }
            for report_minute, bikes in reports
        ]
        fetched_at = datetime(1970, 1, 1) + timedelta(minutes=fetch_minute)
        body = json.dumps({"data": {"stations": entries}})
        row = (next(poll_ids), fetched_at, feeds.STATUS_FEED, body)
        spark.createDataFrame([row], POLLS.schema).coalesce(1).write.parquet(
            source.path, "append"
        )
        return collect_sorted_rows(streams.publish_closed_hours(source, lake))

    assert ingest_poll(129, (70, 2), (129, 9), (9_000, 9)) == []
    assert ingest_poll(131, (70, 2), (80, 4), (131, 9)) == [
        (1, 3_600, 2, 3.0, 2, 4, 0, 1)
    ]
    assert ingest_poll(135, (70, 2), (90, 7), (100, 7)) == [
        (1, 3_600, 2, 3.0, 2, 4, 2, 1)
    ]
    # Duplicates of on-time, late and future-dated reports must not increase any count.
    assert ingest_poll(140, (70, 2), (90, 7), (9_000, 9)) == [
        (1, 3_600, 2, 3.0, 2, 4, 2, 1)
    ]


def test_append_new_scans_only_affected_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), "id bigint", expr("id div 10"))
    archive.append_new(spark.range(25), batch_id=0)
    # Add a corrupt file so that any scan of this partition fails.
    (tmp_path / "period=0/batch_id=0/part-broken.parquet").write_text("not Parquet")
    assert collect_sorted_rows(archive.append_new(spark.range(15, 27), batch_id=1)) == [
        (25,),
        (26,),
    ]


def test_small_batch_is_deduplicated_against_large_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), "id bigint, note string", lit(0))

    def make_batch(start: int, end: int):
        return spark.range(start, end).withColumn("note", lit(None).cast("string"))

    archive.append_new(make_batch(0, 20_000), batch_id=0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 5_000}):
        appended_df = archive.append_new(make_batch(19_990, 20_002), batch_id=1)
    assert collect_sorted_rows(appended_df) == [(20_000, None), (20_001, None)]
    assert archive.read().count() == 20_002
