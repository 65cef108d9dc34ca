"""Lineage truncation that tolerates executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps
from threading import get_ident

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tierlake.session import configured
from tierlake.sources.files import resolve_hadoop_path

# Maps each thread ID to the directories created in its innermost temporary_tables() block.
_temp_folders: dict[int, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is shared by all executors.

    Only local sessions may leave ``spark.checkpoint.dir`` unset; they use a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tierlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tierlake/{prefix}-{uuid.uuid4().hex}"


def write_to_temp_folder(
    spark: SparkSession, prefix: str, write: Callable[[str], None]
) -> str:
    """Write to a new temporary directory, deleted on application exit, and return its path."""
    path = new_temp_path(spark, prefix)
    write(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _temp_folders.get(get_ident(), []).append(path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and return a reliable checkpoint of it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    Unlike a checkpoint, the result has size statistics for broadcast join planning and supports
    column pruning. Each call writes to a new directory, which is deleted when the application or
    the enclosing :func:`temporary_tables` block exits.
    """
    path = write_to_temp_folder(df.sparkSession, "table", df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and the row count observed during the write."""
    metrics = Observation()
    return (
        materialize(df.observe(metrics, count("*").alias("rows"))),
        metrics.get["rows"],
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each query deletes its shuffle files on completion."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def free_unused_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files and caches, such as those left by MLlib.

    Spark detects them only on driver garbage collection, which may not run for half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that this thread materializes inside the block and delete them on exit."""
    thread_id, temp_paths = get_ident(), []
    outer_paths, _temp_folders[thread_id] = _temp_folders.get(thread_id), temp_paths
    try:
        yield
    finally:
        if outer_paths is None:
            del _temp_folders[thread_id]
        else:
            _temp_folders[thread_id] = outer_paths
        for path in temp_paths:
            file_system, hadoop_path = resolve_hadoop_path(SparkSession.active(), path)
            if file_system.delete(hadoop_path, True):
                file_system.cancelDeleteOnExit(hadoop_path)


def keeping_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a step to materialize its result, then clean up its shuffles and intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_tables():
            result_df = step(*args, **kwargs)
            with shuffle_cleanup(result_df.sparkSession):
                result_df = materialize(result_df)
            result_path = _temp_folders[get_ident()].pop()
        _temp_folders.get(get_ident(), []).append(result_path)
        return result_df

    return wrapper


def materialize_bucketed(df: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that operations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"tierlake_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, key)
    write_to_temp_folder(
        spark, "table", lambda path: writer.saveAsTable(table_name, path=path)
    )
    # Spark reads bucketing metadata only from the catalog. Dropping the table keeps its files.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
