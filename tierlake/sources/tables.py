"""Input tables with explicit schemas."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tierlake.sources.files import resolve_hadoop_path
from tierlake.sources.shapes import (
    Renames,
    resolve_column_names,
    group_files_by_columns,
)


def read_parquet(
    spark: SparkSession, schema: str | StructType, *paths: str
) -> DataFrame:
    """Read Parquet files or directories as one DataFrame with exactly the columns in ``schema``.

    Data and partition columns are matched by name, and columns missing from a file are null. This
    supports schema evolution without reading every footer first, as ``mergeSchema`` does.
    """
    expected = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(expected).parquet(*paths).select(*expected.names)


def read_checked_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    renames: Renames | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read source Parquet files by column name, allowing only ``optional`` columns to be missing.

    Every footer is validated up front, so a column mismatch fails fast with
    ``WrongShape``.
    """
    expected = StructType.fromDDL(schema)
    scan = spark.read.schema("_none int").parquet(path)
    file_groups = group_files_by_columns(scan, partial(_read_parquet_columns, spark))
    dfs = []
    for columns, files in file_groups.items():
        columns = [
            *columns,
            *(name for name in scan.columns[1:] if name not in columns),
        ]
        names = resolve_column_names(
            files[0], columns, expected.names, renames, optional
        )
        source_names = dict(zip(names, columns))
        fields = [
            StructField(source_names.get(f.name, f.name), f.dataType) for f in expected
        ]
        reader = spark.read.format("parquet").schema(StructType(fields))
        df = (
            reader.load(files, basePath=path)
            if len(file_groups) > 1
            else reader.load(path)
        )
        dfs.append(
            df.select(*(f"`{field.name}`" for field in fields)).toDF(*expected.names)
        )
    return reduce(DataFrame.union, dfs or [read_parquet(spark, expected)])


def _read_parquet_columns(spark: SparkSession, file: str) -> list[str]:
    parquet, (fs, hadoop_path) = (
        spark._jvm.org.apache.parquet.hadoop,
        resolve_hadoop_path(spark, file),
    )
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return [
            column.getName()
            for column in reader.getFileMetaData().getSchema().getFields()
        ]
    finally:
        reader.close()


@dataclass(frozen=True)
class Table:
    """The name and DDL schema of a raw table."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the ``<name>.parquet`` file or directory under ``data_dir``."""
        return read_parquet(spark, self.schema, f"{data_dir}/{self.name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as run metrics, without using Python workers."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
