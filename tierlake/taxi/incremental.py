"""Incremental trip ingestion from monthly deliveries or a stream."""

import logging
import operator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    datediff,
    unix_date,
)

from tierlake.functions.numeric import clip
from tierlake.functions.times import hour_start, month_start
from tierlake.sources.files import exists
from tierlake.sources.keyed_table import combine_by_column
from tierlake.sources.layers import Lake
from tierlake.sources.tables import read_parquet, create_small_dataframe
from tierlake.streaming.archive import Archive
from tierlake.streaming.file_stream import FileStream
from tierlake.taxi.analyses import MONEY_TOTAL_TYPE, borough_totals
from tierlake.taxi.cleaning import TRIPS, pickup_month, clean_trips

logger = logging.getLogger(__name__)

_DELIVERY_KEYS = ["file_month", "service"]
_DELIVERY_SCHEMA = "file_month date, service string"


@dataclass(frozen=True)
class TripHistory:
    """Table of all valid trips, loaded incrementally by delivery (one month of one service).

    The table is partitioned by pickup month and delivery. Late-arriving trips are therefore added
    without rewriting their month, and retrying an interrupted delivery overwrites only its own
    files. Duplicates always share a delivery, so deduplication does not need to read stored trips.
    """

    lake: Lake

    def read(self) -> DataFrame:
        """Return the stored trips, including ``pickup_month``."""
        return self._stored("trips", f"{TRIPS.schema}, pickup_month date")

    def loaded_deliveries(self) -> DataFrame:
        """Return ``file_month``, ``service`` and ``loaded_at`` for each fully loaded delivery."""
        return self._stored("deliveries", f"{_DELIVERY_SCHEMA}, loaded_at timestamp")

    def load_new(self, raw_trips: DataFrame) -> list[tuple[date, str]]:
        """Load the new deliveries in ``raw_trips`` and return their (month, service) keys."""
        deliveries = raw_trips.select(*_DELIVERY_KEYS).distinct()
        pending = deliveries.join(
            self.loaded_deliveries(), _DELIVERY_KEYS, "anti"
        ).collect()
        new_deliveries = sorted(map(tuple, pending))
        delivery_ids = [f"{month}_{service}" for month, service in new_deliveries]
        logger.info("new deliveries: %s", ", ".join(delivery_ids) or "none")
        if new_deliveries:
            tagged_trips = raw_trips.withColumn(
                "delivery", concat_ws("_", *_DELIVERY_KEYS)
            )
            in_new_month = col("file_month").isin(
                [month for month, _ in new_deliveries]
            )
            (
                clean_trips(
                    tagged_trips.filter(
                        in_new_month & col("delivery").isin(delivery_ids)
                    )
                )
                .select("*", pickup_month())
                .hint("rebalance", "pickup_month", "delivery")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("pickup_month", "delivery")
                .parquet(self._path("trips"))
            )
            # Mark deliveries as loaded only after the write, so a failure leaves them pending.
            self._record(new_deliveries)
        return new_deliveries

    def _record(self, deliveries: list[tuple[date, str]]) -> None:
        keys = create_small_dataframe(
            self.lake.spark, deliveries, _DELIVERY_SCHEMA
        ).coalesce(1)
        log_entries = keys.withColumn("loaded_at", current_timestamp())
        log_entries.write.mode("append").parquet(self._path("deliveries"))

    def _path(self, name: str) -> str:
        return f"{self.lake.root}/trip_history/{name}"

    def _stored(self, name: str, schema: str) -> DataFrame:
        paths = [self._path(name)] if exists(self.lake.spark, self._path(name)) else []
        return read_parquet(self.lake.spark, schema, *paths)


def delivery_summary(history: DataFrame) -> DataFrame:
    """Summarize trips, revenue, deliveries and late-arriving trips by pickup month and service."""
    is_late = month_start(col("file_month")) > col("pickup_month")
    return history.groupBy("pickup_month", "service").agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        count_distinct("file_month").alias("deliveries"),
        count_if(is_late).alias("late_trips"),
    )


def stream_hourly_revenue(
    source: FileStream, zones: DataFrame, lake: Lake
) -> DataFrame:
    """Upsert hourly trip counts and revenue per borough from a raw trip stream; return the table.

    Trips are deduplicated across batches and counted in their pickup hour, however late they are.
    """
    # Duplicates share a file and a pickup day. Put all of a file's late trips in one archive
    # period, so that a few late rows do not trigger reads of earlier months' daily periods.
    day_offset = clip(datediff(col("pickup_at").cast("date"), "file_month"), -1, 31)
    period = 100 * unix_date("file_month") + day_offset
    archive = Archive(
        lake.spark, f"{lake.root}/archive/counted_trips", TRIPS.schema, period
    )
    hourly = lake.keyed_table(
        "hourly_revenue",
        f"hour_start timestamp_ntz, borough string, trips bigint, revenue {MONEY_TOTAL_TYPE}",
        ["hour_start", "borough"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_trips = archive.append_new(clean_trips(batch), batch_id)
        delta = borough_totals(
            new_trips, zones, hour_start(col("pickup_at")).alias("hour_start")
        )
        hourly.merge(
            delta, combine_by_column(trips=operator.add, revenue=operator.add), batch_id
        )

    trips = source.read(lake.spark, TRIPS.schema)
    source.for_each_batch(trips, process_batch, lake.progress_folder("hourly_revenue"))
    return hourly.read()
