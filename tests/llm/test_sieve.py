"""Test that the Bloom filter prunes most rows before a join without changing the result."""

import pytest

from tests.llm.made_up import create_documents_df
from tests.support import assert_same_rows
from tierlake.llm import sieve
from tierlake.sources.tables import create_small_dataframe

IDS = [None, -1, -1, 2**63 - 1, *range(300), *(n << 33 for n in range(1, 300))]
MATCHING_IDS = IDS[::10]


@pytest.fixture
def docs(spark):
    return create_documents_df(spark, [(doc_id, "text") for doc_id in IDS])


@pytest.fixture
def findings(spark):
    return create_small_dataframe(
        spark,
        [(doc_id, True) for doc_id in MATCHING_IDS],
        "doc_id bigint, found boolean",
    )


def test_sparse_bloom_filter_passes_only_matching_rows(docs, findings):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(docs, findings, "doc_id")
    # ID 0 is a false positive because it maps to the same bit as null.
    assert {row.doc_id for row in candidates_df.collect()} == {*MATCHING_IDS, 0}
    assert candidates_df.count() + unmatched_df.count() == len(IDS)


def test_joins_are_exact_with_saturated_bloom_filter(docs, findings, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    left = sieve.join_by_id(docs, findings, "left").select("doc_id", "found")
    anti = sieve.join_by_id(docs, findings, "anti").select("doc_id")
    assert_same_rows(left, [(doc_id, doc_id in MATCHING_IDS or None) for doc_id in IDS])
    assert_same_rows(anti, [(doc_id,) for doc_id in IDS if doc_id not in MATCHING_IDS])
