"""CSV and line-oriented text I/O. Schemas are always declared, never inferred."""

import csv
import io
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, left, length, when
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.session import shuffle_partitions, task_slots
from tierlake.sources.files import read_text
from tierlake.sources.shapes import (
    Renames,
    resolve_column_names,
    group_files_by_columns,
)

MALFORMED_LINE = "malformed_line"
_HEADER_BYTES = 1 << 14


@dataclass(frozen=True)
class CsvDialect:
    """Format options for CSV files with a header. Quotes in quoted fields are escaped by doubling.

    LF and CRLF line endings may be mixed. ``multiline`` allows line breaks inside quoted fields,
    and a CR anywhere except at the end of the last field. It makes files non-splittable, so leave
    it disabled for tables without free text. ``keeps_empty_text`` reads a quoted empty field as an
    empty string instead of null.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    multiline: bool = False
    keeps_empty_text: bool = False

    def options(self) -> dict[str, str | bool]:
        """Return the options shared by Spark's CSV reader and writer, which keep text verbatim."""
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "multiLine": self.multiline,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def reader_options(self) -> dict[str, str | bool]:
        """Return the shared CSV options merged with the reader-only options."""
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED_LINE}
        if self.multiline:
            # Otherwise Spark auto-detects a single line ending for the whole file.
            options["lineSep"] = "\n"
        if self.keeps_empty_text:
            options["nullValue"] = "\uffff"
        return {**self.options(), **options}


PLAIN_CSV = CsvDialect()
FREE_TEXT_CSV = CsvDialect(multiline=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    dialect: CsvDialect = PLAIN_CSV,
    renames: Renames | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read CSV files, compressed or not, resolving the schema's columns from each file's header.

    Raises ``WrongShape`` immediately if a file lacks a column that is not ``optional``. A
    record with an unparsable value or the wrong number of fields does not fail the job: its text is
    kept in the extra column ``malformed_line``, which is null for all other records. Parsing
    depends only on the dialect, regardless of input size.
    """
    target_schema = StructType.fromDDL(f"{schema}, {MALFORMED_LINE} string")

    def read_records(file_schema: StructType, paths: str | list[str]) -> DataFrame:
        reader = spark.read.options(**dialect.reader_options())
        if not dialect.multiline:
            return reader.schema(file_schema).csv(paths).to(target_schema)
        *fields, last_field, malformed_field = file_schema
        raw_schema = StructType(
            [*fields, StructField(last_field.name, StringType()), malformed_field]
        )
        return _strip_line_ending(
            reader.schema(raw_schema).csv(paths), file_schema, dialect
        ).to(target_schema)

    all_files_df = read_records(target_schema, path)
    files_by_header = group_files_by_columns(
        all_files_df, partial(header_of, spark, dialect=dialect)
    )
    dfs = []
    files_by_header.pop((), None)
    for header, files in files_by_header.items():
        names = resolve_column_names(
            files[0], header, target_schema.names[:-1], renames, optional
        )
        file_schema = StructType(
            [
                (
                    target_schema[name]
                    if name
                    else StructField(f"_unused_{index}", StringType())
                )
                for index, name in enumerate([*names, MALFORMED_LINE])
            ]
        )
        dfs.append(
            all_files_df
            if len(files_by_header) == 1 and file_schema == target_schema
            else read_records(file_schema, files)
        )
    return reduce(DataFrame.union, dfs or [all_files_df])


def header_of(
    spark: SparkSession, file: str, dialect: CsvDialect = PLAIN_CSV
) -> list[str]:
    """Return the column names from a file's first non-blank line, or ``[]`` for an empty file."""
    head = read_text(spark, file, dialect.encoding, _HEADER_BYTES).lstrip("\ufeff \r\n")
    return next(
        csv.reader(io.StringIO(head, newline=None), delimiter=dialect.separator), []
    )


def csv_rules() -> dict[str, Column]:
    """Return the validation rule requiring records from :func:`read_csv` to match the schema."""
    return {"malformed": col(MALFORMED_LINE).isNull()}


def filter_well_formed(df: DataFrame) -> DataFrame:
    """Return the records from :func:`read_csv` that match the schema."""
    return df.filter(col(MALFORMED_LINE).isNull()).drop(MALFORMED_LINE)


def filter_malformed(df: DataFrame) -> DataFrame:
    """Return the malformed records from :func:`read_csv`, including their raw text."""
    return df.filter(col(MALFORMED_LINE).isNotNull())


def write_csv(
    df: DataFrame, folder: str, name: str, dialect: CsvDialect = PLAIN_CSV
) -> str:
    """Write a DataFrame as the CSV dataset ``name`` under ``folder`` and return its path."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").options(**dialect.options())
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return path


def read_lines(
    spark: SparkSession, path: str | list[str], crlf: bool = True
) -> DataFrame:
    """Read every text file under one or more paths as ``source_file`` and ``raw_line``.

    Lines end in LF or CRLF; if ``crlf`` is false, a CR before the LF is part of the line. Gzip is
    not splittable, so if the input includes gzip and has fewer files than task slots, the lines are
    repartitioned to parallelize downstream parsing.
    """
    line = _strip_trailing_cr(col("value")) if crlf else col("value")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"), line.alias("raw_line")
    )
    files = lines_df.inputFiles()
    if len(files) < task_slots(spark) and any(file.endswith(".gz") for file in files):
        return lines_df.repartition(shuffle_partitions(spark))
    return lines_df


def _strip_line_ending(
    df: DataFrame, schema: StructType, dialect: CsvDialect
) -> DataFrame:
    """Strip the trailing CR from the last field, read as a string, and cast it to its schema type.

    Records that fail the cast are marked as malformed.
    """
    last_field = schema[-2]
    text = when(col(last_field.name) != "\r", _strip_trailing_cr(col(last_field.name)))
    value = text.try_cast(last_field.dataType)
    line = concat_ws(dialect.separator, *schema.names[:-2], text)
    malformed_line = coalesce(
        MALFORMED_LINE, when(text.isNotNull() & value.isNull(), line)
    )
    return df.withColumns({last_field.name: value, MALFORMED_LINE: malformed_line})


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
