"""Test token counting, packing and storage against the IDs from the tokenizer libraries."""

import os
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tierlake.llm import packing, token_files
from tierlake.llm.simple8b import BLOCK_SIZE, CodedIds, Packed
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.tokenizing import DocumentEncoder, Vocabulary

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_ids(name: str, texts) -> list[list[int]]:
    path, texts = str(Path(os.environ["TOKENIZER_DIR"], name)), [
        text or "" for text in texts
    ]
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_batch_encoding_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr("tierlake.llm.tokenizing._REMEMBERED_IDS", 5_000)
    rng = Random(1)
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[1:]))) + [" ", ".", ","] * 6
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(alphabet, k=40)) for _ in range(500)
    ]
    boundaries = [2, 50, 509, 512, 514]
    texts += [generate_text(900, seed) for seed in range(5)] + texts
    batches = [
        pa.record_batch({"text": batch})
        for batch in np.split(np.array(texts, object), boundaries)
    ]
    encoded = DocumentEncoder(spark, Vocabulary.read(name), end_id=7)(batches)
    actual = [
        list(token_ids)
        for _, ids, offsets in encoded
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [[*ids, 7] for ids in reference_token_ids(name, texts)]


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    doc_ids, texts = zip(*edge_case_rows(), (1, "<|endoftext|>"), (2, "<|ENDOFTEXT|>"))
    sizes = [len((text or "").encode()) for text in texts]
    for name in (PIECES, WORDS):
        counts = count_tokens(
            create_documents_df(spark, zip(doc_ids, texts)),
            Vocabulary.read(name),
            tmp_path,
        )
        assert_same_rows(
            counts, zip(doc_ids, sizes, map(len, reference_token_ids(name, texts)))
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    vocabulary = Vocabulary.read(WORDS)
    count_tokens(
        create_documents_df(spark, enumerate(["a b", "A  B", "c"])),
        vocabulary,
        tmp_path / "real",
    )
    cached = spark.read.parquet(f"{tmp_path}/real")
    assert collect_sorted_rows(cached.select("n_tokens")) == [(1,), (2,)]

    # Seed the cache with fake counts, each stored twice, so that cache hits are identifiable.
    fake_cache = cached.union(cached).withColumn("n_tokens", cached.n_tokens * 100)
    fake_cache.write.partitionBy("tokenizer").parquet(f"{tmp_path}/forged")
    docs = create_documents_df(spark, enumerate(["a\nb", "d e f", "d e f"]))
    assert collect_sorted_rows(
        count_tokens(docs, vocabulary, tmp_path / "forged").select("n_tokens")
    ) == collect_sorted_rows([(200,), (3,), (3,)])
    assert spark.read.parquet(f"{tmp_path}/forged").count() == 5


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 50))
def test_tightest_packing_minimizes_slack(lengths, capacity):
    selected = packing.find_tightest_packing(Counter(lengths), capacity)
    sums = (sum(subset) for size in range(10) for subset in combinations(lengths, size))
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_packing_plan_for_billions_of_chunks_is_compact_with_low_slack():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 513)}
    plan = list(packing.plan_minimum_slack_packing(histogram, 512))
    placed = Counter()
    for pattern, n_sequences in plan:
        assert sum(pattern.elements()) <= 512
        placed.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    n_tokens = sum(length * count for length, count in histogram.items())
    assert placed == histogram and len(plan) < 2 * 512
    assert 512 * sum(n_sequences for _, n_sequences in plan) < 1.005 * n_tokens


def test_packed_sequences_contain_every_token_once_without_gaps(spark):
    input_rows = edge_case_rows() + [
        (n, generate_text(7 if n % 3 else n, n % 40)) for n in range(300)
    ]
    chunks = packing.chunk_documents(
        create_documents_df(spark, input_rows), Vocabulary.read(WORDS), 2, 100
    )
    placed = packing.place_pieces(chunks, 100)
    sequences = {
        row[0]: row for row in packing.assemble_sequences(placed, 100, 9).collect()
    }
    actual, filled = [], Counter()
    for chunk in placed.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == filled[chunk.sequence_id]
        filled[chunk.sequence_id] += chunk.length
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, ids, chunk.doc_tokens))

    encoded = reference_token_ids(WORDS, [text for _, text in input_rows])
    expected = [
        (doc_id, start, ids[start : start + 100], len(ids))
        for (doc_id, _), ids in zip(input_rows, ([*ids, 2] for ids in encoded))
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(actual, expected)
    assert (
        sorted(filled) == list(range(len(filled)))
        and len(filled) <= filled.total() / 100 + 3
    )
    for sequence_id, length in filled.items():
        padding = 0 if length.bit_count() == 1 else 100 - length
        assert unpack_token_ids(sequences[sequence_id].ids)[length:] == [9] * padding


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.place_pieces(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8
        )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=6),
    st.randoms(),
)
def test_simple8b_round_trips_arbitrary_ranges(segments, rng):
    np_rng = np.random.default_rng(len(segments))
    samples = [np_rng.integers(0, 2**width, count) for width, count in segments]
    ids = np.concatenate([*samples, [2**32 - 1, 0]]).astype("<u4")
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert list(Packed.of(ids).values(0, len(ids))) == list(ids)
    assert list(CodedIds.of(ids).ids(0, len(ids))) == list(ids)
    assert list(CodedIds.of(ids).ids(start, stop)) == list(ids[start:stop])


def test_simple8b_word_layout_matches_published_format():
    packed = Packed.of(np.array([0] * 240 + [1, 2, 2**14, 4, 2**31], "<u4"))
    word_4x15_bits = 12 << 60 | 4 << 45 | 2**14 << 30 | 2 << 15 | 1
    assert list(packed.words) == [0, word_4x15_bits, 15 << 60 | 2**31]


def test_escaping_rare_large_ids_reduces_encoded_size():
    ids = np.where(np.arange(8 * BLOCK_SIZE) % 6 == 0, 50_000, 5).astype("<u4")
    encoded = CodedIds.of(ids)
    assert len(encoded.codes.words) + len(encoded.escaped.words) < 0.5 * len(
        Packed.of(ids).words
    )


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    input_rows = edge_case_rows() + [
        (n * 37 % 101, generate_text(n, n)) for n in range(100)
    ]
    docs = create_documents_df(spark, input_rows)
    folder = str(tmp_path / "our tokens")
    manifest = token_files.write_token_files(
        docs, Vocabulary.read(WORDS), 1, folder, 1_000
    )
    # Simulate an orphaned shard from a lost executor, using dummy content.
    Path(folder, "shard-0000000-000000-lost.s8b").write_bytes(b"SIMPLE8B")
    stored = token_files.read_token_files(spark, folder).orderBy("start").collect()

    doc_ids, texts = zip(*(row for row in input_rows if row[0] is not None))
    expected = zip(
        doc_ids, ([*token_ids, 1] for token_ids in reference_token_ids(WORDS, texts))
    )
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored], expected
    )
    assert [row.doc_id for row in stored] == sorted(doc_ids) and manifest.count() > 8
    assert [row.start for row in stored] == [
        0,
        *(row.start + row.n_tokens for row in stored[:-1]),
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, Vocabulary.read(WORDS), 1, folder)
    with pytest.raises(ValueError, match="not a whole"):
        token_files.Shard.from_bytes(
            Path(folder, manifest.first().file).read_bytes()[:-8]
        )


def test_empty_input_produces_no_counts_chunks_or_shards(spark, tmp_path):
    docs = create_documents_df(spark, [])
    vocabulary = Vocabulary.read(WORDS)
    assert count_tokens(docs, vocabulary, tmp_path / "cache").isEmpty()
    assert packing.place_pieces(
        packing.chunk_documents(docs, vocabulary, 2, 64), 64
    ).isEmpty()
    assert token_files.write_token_files(
        docs, vocabulary, 1, f"{tmp_path}/files"
    ).isEmpty()
    assert token_files.read_token_files(spark, f"{tmp_path}/files").isEmpty()
