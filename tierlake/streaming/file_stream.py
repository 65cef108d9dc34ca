"""A streaming source over a directory of incoming files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# By default, Spark ignores files more than a week older than the newest file. Raise the limit so
# backfilled files that preserve their modification times are still processed.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class FileStream:
    """A streaming file source and its micro-batch settings.

    With a trigger ``interval``, such as ``"5 minutes"``, the query runs indefinitely. Without one,
    it processes all available new files and then stops. In both cases, the next run resumes from
    the checkpoint.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema, reading the oldest files first."""
        reader = spark.readStream.format(self.file_format).schema(schema)
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return reader.options(header=True, **limits).load(self.path)

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
    ) -> None:
        """Run the streaming query, calling ``process_batch`` with each micro-batch and its ID.

        After a restart, the last batch may be replayed with the same ID and rows. The query is
        stopped if ``awaitTermination`` is interrupted, so it is never left running.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
