"""Test file readers and writers. Malformed records are synthetic and deliberately corrupted."""

import csv
import gzip
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_sorted_rows
from tierlake.plans.lineage import checkpoint, materialize, shared_folder
from tierlake.session import configured
from tierlake.sources import delimited
from tierlake.sources.files import find_input
from tierlake.sources.shapes import WrongShape
from tierlake.sources.tables import read_parquet


def test_malformed_records_are_separated_with_raw_text(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n1,2\n3,\n4,abc\n5\n6,7,8\n")
    records = materialize(
        delimited.read_csv(spark, str(tmp_path / "in.csv"), "a int, b int")
    )
    assert collect_sorted_rows(delimited.filter_well_formed(records)) == [
        (1, 2),
        (3, None),
    ]
    malformed_lines = delimited.filter_malformed(records).select(
        delimited.MALFORMED_LINE
    )
    assert collect_sorted_rows(malformed_lines) == [("4,abc",), ("5",), ("6,7,8",)]


def test_csv_round_trip_preserves_free_text(spark, tmp_path):
    schema = "n int, text string"
    texts = list(enumerate(EDGE_CASE_TEXTS))
    input_df = spark.createDataFrame(texts, schema)
    path = delimited.write_csv(
        input_df, str(tmp_path), "texts", delimited.FREE_TEXT_CSV
    )
    records = delimited.read_csv(spark, path, schema, delimited.FREE_TEXT_CSV)
    assert_same_rows(
        delimited.filter_well_formed(records), [(n, text or None) for n, text in texts]
    )


@pytest.mark.parametrize("small_up_to", ["10m", -1])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_mixed_line_endings_parse_identically_at_any_size(
    spark, tmp_path, small_up_to, header_end
):
    csv_body = '1,a,Drama\r\n2,b\rc,Noir\n   \n3,"d\r\ne\nf","War"\r\n4,g,\r\n'
    (tmp_path / "in.csv").write_bytes(f"id,title,genre{header_end}{csv_body}".encode())
    schema = "id int, title string, genre string"
    dialect = delimited.FREE_TEXT_CSV
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": small_up_to}):
        records = materialize(delimited.read_csv(spark, str(tmp_path), schema, dialect))
    expected = [
        (1, "a", "Drama"),
        (2, "b\rc", "Noir"),
        (3, "d\r\ne\nf", "War"),
        (4, "g", None),
    ]
    assert (
        collect_sorted_rows(delimited.filter_well_formed(records)) == expected
        and records.count() == 5
    )


def test_trailing_numeric_field_is_parsed_with_lf_or_crlf(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'text,n\n"",1\r\n,2\nb,\r\nc,x\r\n')
    dialect = delimited.CsvDialect(multiline=True, keeps_empty_text=True)
    records = materialize(
        delimited.read_csv(spark, str(tmp_path), "text string, n int", dialect)
    )
    expected = [("", 1, None), (None, 2, None), ("b", None, None), ("c", None, "c,x")]
    assert_same_rows(records, expected)


def test_csv_without_free_text_is_split_and_scanned_only_once(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"n\r\n" + b"7\n8\r\n" * 2_000)
    spark.sparkContext.setJobGroup("reading", "declaring a CSV input")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        records = delimited.read_csv(spark, str(tmp_path), "n int")
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("reading") == []
        assert (
            records.rdd.getNumPartitions() > 1
            and records.agg(F.sum("n")).first()[0] == 30_000
        )


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "one file.csv").write_text("\ufeffa,b\n1,2\n")
    (tmp_path / "other.csv.gz").write_bytes(gzip.compress(b'Bee,note,c,"A"\n4,x,5,3\n'))
    (tmp_path / "empty.csv").write_text("")
    read = partial(delimited.read_csv, spark, str(tmp_path), "a int, b int, c int")
    records = materialize(read(renames={"bee": "b"}, optional=["c"]))
    assert collect_sorted_rows(delimited.filter_well_formed(records)) == [
        (1, 2, None),
        (3, 4, 5),
    ]
    with pytest.raises(WrongShape, match="one file.csv has 0 columns for 'c'"):
        read(renames={"bee": "b"})


def test_read_lines_handles_crlf_unless_disabled(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b"a\r\nb\rc\n"))
    for crlf, first_line in ((True, "a"), (False, "a\r")):
        lines = delimited.read_lines(spark, str(tmp_path), crlf).select("raw_line")
        assert collect_sorted_rows(lines) == [(first_line,), ("b\rc",)]


@pytest.mark.parametrize("small_up_to", ["10m", -1])
def test_latin1_with_semicolons(spark, tmp_path, small_up_to):
    (tmp_path / "in.csv").write_bytes(
        'code;place\n09;"Île; d""été"\n'.encode("latin-1")
    )
    dialect = delimited.CsvDialect(";", "ISO-8859-1")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": small_up_to}):
        records = delimited.read_csv(
            spark, str(tmp_path), "code string, place string", dialect
        )
    assert collect_sorted_rows(delimited.filter_well_formed(records)) == [
        ("09", 'Île; d"été')
    ]


def test_read_lines_repartitions_single_gzip_file(spark, tmp_path):
    texts = [f"line {number}" for number in range(100)] + [""]
    (tmp_path / "in.csv.gz").write_bytes(
        gzip.compress("".join(f"{t}\n" for t in texts).encode())
    )
    lines = delimited.read_lines(spark, str(tmp_path)).select(
        "raw_line", spark_partition_id()
    )
    actual, partition_ids = zip(*lines.collect())
    assert sorted(actual) == sorted(texts) and len(set(partition_ids)) > 1


def test_parquet_columns_are_matched_by_name_across_files(spark, tmp_path):
    spark.sql("SELECT 1 AS a, 2 AS b").write.mode("append").parquet(str(tmp_path))
    spark.sql("SELECT 5 AS fee, 4 AS b, 3 AS a").write.mode("append").parquet(
        str(tmp_path)
    )
    table = read_parquet(spark, "a int, b int, fee int", str(tmp_path))
    assert collect_sorted_rows(table) == [(1, 2, None), (3, 4, 5)]


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'ratings'"):
        find_input(spark, str(tmp_path), "ratings")


def test_store_overwrites_all_partitions_of_target_table_only(spark, lake):
    lake.store("other", spark.range(3))
    lake.store(
        "numbers", spark.range(4).selectExpr("id", "id % 2 AS parity"), ["parity"]
    )
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        stored = lake.store(
            "numbers", spark.sql("SELECT 9L AS id, 1L AS parity"), ["parity"]
        )
    assert collect_sorted_rows(stored) == [(9, 1)]
    assert spark.read.parquet(f"{lake.root}/silver/other").count() == 3


@pytest.mark.parametrize("single_file", [False, True])
def test_publish_sorts_globally_across_parquet_and_csv_files(spark, lake, single_file):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lake.publish(
            "numbers", spark.range(500).repartition(5), [desc("id")], single_file
        )
    parquet_files = sorted(Path(lake.root, "gold/parquet/numbers").glob("part-*"))
    csv_files = sorted(Path(lake.root, "gold/csv/numbers").glob("part-*"))
    records = [
        row
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]

    expected_ids = list(range(499, -1, -1))
    assert (len(parquet_files) == 1) == (len(csv_files) == 1) == single_file
    assert pq.read_table(parquet_files)["id"].to_pylist() == expected_ids
    assert [int(record["id"]) for record in records] == expected_ids


def test_checkpoint_and_materialize_write_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert all(
        checkpoint_dir in file for file in materialize(checkpointed_df).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
