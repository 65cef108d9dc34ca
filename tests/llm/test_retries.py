"""Test that results are unchanged when a task fails after producing its output and is retried."""

from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.made_up import create_documents_df, replace_words, generate_text
from tests.support import collect_sorted_rows
from tierlake.llm import packing, token_files
from tierlake.llm.jaccard_join import JaccardJoin
from tierlake.llm.substring_dedup import SubstringDedup
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.tokenizing import Vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"


def fail_first_attempts(marker_path: Path) -> AbstractContextManager:
    """Patch ``mapInArrow`` to touch a marker file and fail at the end of each first attempt."""
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow(df, func, schema):
        def fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise RuntimeError("lost on purpose")

        return original_map_in_arrow(df, fail_once, schema)

    return patch.object(DataFrame, "mapInArrow", map_in_arrow)


def near_duplicates(docs, folder):
    return collect_sorted_rows(JaccardJoin().classes(docs))


def repeated_passages(docs, folder):
    return collect_sorted_rows(SubstringDedup().report(docs))


def counts_and_their_cache(docs, folder):
    counts = count_tokens(docs, Vocabulary.read(WORD_TOKENIZER), folder)
    return collect_sorted_rows(counts), collect_sorted_rows(
        docs.sparkSession.read.parquet(folder)
    )


def packed_pieces(docs, folder):
    return collect_sorted_rows(
        packing.place_pieces(
            packing.chunk_documents(docs, Vocabulary.read(WORD_TOKENIZER), 2, 64), 64
        )
    )


def stored_tokens(docs, folder):
    token_files.write_token_files(
        docs, Vocabulary.read(WORD_TOKENIZER), 1, folder, shard_tokens=500
    )
    return collect_sorted_rows(token_files.read_token_files(docs.sparkSession, folder))


@pytest.mark.parametrize(
    "job",
    [
        near_duplicates,
        repeated_passages,
        counts_and_their_cache,
        packed_pieces,
        stored_tokens,
    ],
)
def test_task_retries_do_not_change_results(spark, tmp_path, job):
    docs = create_documents_df(
        spark, [(n, replace_words(generate_text(150, n % 8), n % 3)) for n in range(40)]
    )
    expected = job(docs, f"{tmp_path}/undisturbed")
    with fail_first_attempts(tmp_path / "losses"):
        assert job(docs, f"{tmp_path}/retried") == expected
    assert (tmp_path / "losses").exists()
