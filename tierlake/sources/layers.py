"""A job's output directory, organized into bronze, silver and gold layers."""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tierlake.plans.execution import run_concurrently, timed
from tierlake.plans.lineage import checkpoint, new_temp_path
from tierlake.sources.delimited import write_csv
from tierlake.sources.files import qualify_path, write_text
from tierlake.sources.keyed_table import KeyedTable
from tierlake.sources.tables import read_parquet, create_small_dataframe

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 10
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


@dataclass(frozen=True)
class Lake:
    """Medallion-style storage for a job's tables.

    ``bronze`` holds parsed raw input, ``silver`` cleaned tables, ``gold`` published results,
    ``quarantine`` invalid input and ``reports`` run metrics. Each write overwrites only its target
    table, so a rerun replaces any partial output from a failed run. Each write also returns the
    table read back from storage, so downstream steps do not recompute it.

    Upsert tables are stored under ``merged`` and registered in the catalog under ``database``,
    which defaults to a name derived from ``root``.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared temporary directory."""
        return cls(spark, new_temp_path(spark, "lake"))

    def land(self, name: str, df: DataFrame) -> DataFrame:
        """Write parsed input to the bronze layer so the raw text is parsed only once."""
        return self._write(df, f"bronze/{name}")

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a cleaned table to the silver layer.

        Rebalancing avoids small files while splitting skewed partitions across tasks. With
        ``sort_by``, files are sorted and use small Parquet pages so filters can skip most pages.
        """
        rebalanced = df.hint("rebalance", *partition_by) if partition_by else df
        if not sort_by:
            return self._write(rebalanced, f"silver/{name}", partition_by)
        ordered = rebalanced.sortWithinPartitions(*partition_by, *sort_by)
        return self._write(
            ordered, f"silver/{name}", partition_by, **_SMALL_PAGE_OPTIONS
        )

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write invalid input to quarantine for inspection."""
        return self._write(df, f"quarantine/{name}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        single_file: bool = False,
    ) -> DataFrame:
        """Write a sorted result to the gold layer as Parquet and CSV, and log a preview.

        Rows are sorted across files in file name order; without ``order_by``, the existing order
        is used. Use ``single_file`` for results whose size does not grow with the input. Only the
        final rows pass through a single task.
        """
        partitioned = df.repartition(1) if single_file else df
        sort = partitioned.sortWithinPartitions if single_file else partitioned.orderBy
        ordered = checkpoint(sort(*order_by) if order_by else partitioned)
        outputs = run_concurrently(
            self.spark,
            {
                "parquet": partial(self._write, ordered, f"gold/parquet/{name}"),
                "csv": partial(write_csv, ordered, f"{self.root}/gold/csv", name),
                "preview": partial(ordered.take, PREVIEW_ROWS),
            },
        )
        lines = [
            df.columns,
            *([str(value)[:40] for value in row] for row in outputs["preview"]),
        ]
        logger.info(
            "published %s\n%s", name, "\n".join(" | ".join(line) for line in lines)
        )
        return outputs["parquet"]

    def publish_all(
        self,
        results: Mapping[str, tuple[DataFrame, Sequence[Column | str]]],
        single_file: bool = False,
    ) -> dict[str, DataFrame]:
        """Publish several results concurrently, each with its own sort order."""
        steps = {
            name: partial(self.publish, name, df, order_by, single_file)
            for name, (df, order_by) in results.items()
        }
        return run_concurrently(self.spark, steps)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Open an upsert table, creating it if it does not exist."""
        database = (
            self.database
            or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        database_dir = qualify_path(self.spark, f"{self.root}/merged")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{at}}", at=database_dir
        )
        return KeyedTable(
            self.spark,
            f"{database}.{name}",
            f"{database_dir}/{name}",
            schema,
            keys,
            **options,
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/progress/{stream_name}"

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log run metrics and write them to a JSON file."""
        logger.info("%s: %s", name, json.dumps(metrics, default=str))
        text = json.dumps(metrics, default=str, indent=2)
        write_text(self.spark, f"{self.root}/reports/{name}.json", text + "\n")

    def report_row_counts(self, row_counts: Mapping[str, int]) -> DataFrame:
        """Report row counts and return them as a DataFrame of ``dataset`` and ``row_count``."""
        self.report("row_counts", row_counts)
        return create_small_dataframe(
            self.spark, row_counts.items(), "dataset string, row_count bigint"
        )

    def _write(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        path = f"{self.root}/{table}"
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **options
        )
        _, seconds = timed(partial(writer.partitionBy(*partition_by).parquet, path))
        logger.info("wrote %s in %.1f s", table, seconds)
        return read_parquet(self.spark, df.schema, path)
