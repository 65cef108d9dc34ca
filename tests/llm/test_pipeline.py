"""End-to-end and per-stage tests for the corpus pipeline."""

import zlib
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan, scratch_table_sizes
from tierlake.llm.corpus import BENCHMARK, DOCUMENTS, stored
from tierlake.llm.queries import END_ID, build_packing_layout
from tierlake.session import configured
from tierlake.sources.tables import create_small_dataframe

EDGE_CASE_IDS = [doc_id for doc_id, _ in edge_case_rows()]
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [EDGE_CASE_IDS[len(EDGE_CASE_TEXTS)], -7, -7, None],
    "near_duplicates": set(EDGE_CASE_IDS),
    "substring_dedup": set(EDGE_CASE_IDS),
    "decontamination": EDGE_CASE_IDS,
    "packing": EDGE_CASE_IDS,
}


def write_tables(spark, data_dir, docs: list[tuple], benchmark_items: list[str]) -> str:
    rows_with_metadata = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in docs
    ]
    create_small_dataframe(spark, rows_with_metadata, DOCUMENTS.schema).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(
        spark, enumerate(benchmark_items), BENCHMARK.schema
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_text(5_000, 1)
    passage = generate_text(60, 2)
    benchmark_item = generate_text(30, 3)
    docs = [
        (1, clean_text.upper()),
        (2, clean_text),
        (2, clean_text),
        (3, replace_words(clean_text, 7, 700)),
        (4, f"{generate_text(100, 4)} {passage}"),
        (5, f"{passage} {generate_text(100, 5)}"),
        (6, f"{generate_text(100, 6)} {benchmark_item}"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    with patch.object(corpus_pipeline, "stored", materialize_and_capture):
        layout_pdf = corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, docs, [benchmark_item])
        ).toPandas()

    ids_by_stage = [
        sorted(row.doc_id for row in stage_df.collect())
        for stage_df in stage_outputs[:-1]
    ]
    assert ids_by_stage == [[2, 2, 3, 4, 5, 6], [2, 4, 5, 6], [2, 4, 5, 6], [2, 4, 5]]
    remaining_text = generate_text(100, 5)
    assert stage_outputs[3].where("doc_id = 5").first() == (
        5,
        remaining_text,
        None,
        "web",
        len(remaining_text),
    )
    lengths = layout_pdf.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (
        list(lengths.index) == [2, 4, 5]
        and (lengths.length == lengths.doc_tokens).all()
    )
    assert layout_pdf.groupby("sequence_id").length.sum().max() == 4_096


def test_packed_sequences_match_layout(spark, tmp_path):
    docs = create_documents_df(
        spark, [(1, generate_text(5_000, 1)), (2, generate_text(100, 2)), (3, None)]
    )
    output_dir = f"{tmp_path}/sequences"
    with configured(spark, {corpus_pipeline.SEQUENCES_SETTING: output_dir}):
        layout = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert_same_rows(build_packing_layout(docs), layout)

    sequences = {
        row.sequence_id: row for row in spark.read.parquet(output_dir).collect()
    }
    assert sum(row.length for row in sequences.values()) == sum(
        row.length for row in layout
    )
    for chunk in layout:
        token_bytes = sequences[chunk.sequence_id].ids[4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert zlib.crc32(token_bytes) == chunk.ids_crc32
    for _, length, _, token_bytes in sequences.values():
        assert token_bytes[4 * length :] == END_ID.to_bytes(4, "little") * (
            4_096 - length
        )


def test_packing_materializes_one_compact_token_table_and_avoids_reshuffle(
    spark, tmp_path, scratch
):
    docs = create_documents_df(
        spark, [(n, generate_text(1_000 + n, n)) for n in range(100)]
    )
    layout_df = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert "Exchange" not in physical_plan(layout_df)
    (table_size,) = scratch_table_sizes(scratch)
    assert table_size < 2 * layout_df.agg(F.sum("length")).first()[0]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(spark, tmp_path, [], [None, "", generate_text(30, 3)])
    rows_without_metadata = [(*row, None, None, None) for row in edge_case_rows()]
    docs = create_documents_df(
        spark, rows_without_metadata, DOCUMENTS.schema
    ).withColumn("tags", expr("map(1, 2)"))
    result_df = stage(spark, docs, data_dir)
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        stored(result_df).select("doc_id"), zip(EXPECTED_IDS_BY_STAGE[name])
    )
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
