"""Test that exact and near duplicates of earlier passages are removed and other text is kept."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    max_text_by_id,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    split,
)
from tests.support import assert_same_rows, scratch_table_sizes, shuffles_of
from tierlake.llm import compact_windows as windows
from tierlake.llm.arrays import mix64, odd_multipliers, lengths_to_offsets
from tierlake.llm.substring_dedup import SubstringDedup

PASSAGE = generate_text(120, 1)
HIDDEN = generate_text(60, 2).split()
CORPUS = {
    1: f"{generate_text(30, 11)} {PASSAGE} {generate_text(30, 12)}",
    2: f"{generate_text(40, 13)}\n{PASSAGE.upper()}\n{generate_text(9, 14)}",
    3: PASSAGE,
    # Documents 4 and 5 are near duplicates with no exact 50-word match.
    4: f"{generate_text(20, 15)} {replace_words(PASSAGE, 35, 84)} {generate_text(20, 16)}",
    5: " ".join(word for pos, word in enumerate(PASSAGE.split()[:90]) if pos != 45),
    6: f"{generate_text(20, 17)} {' '.join(PASSAGE.split()[10:59])} {generate_text(20, 18)}",
    7: replace_words(PASSAGE, *range(0, 120, 8)),
    # Every shingle of HIDDEN first occurs in one of these short fragments.
    **{
        10 + n: f"{generate_text(99, n + 20)} {' '.join(HIDDEN[n : n + 9])}"
        for n in range(56)
    },
    70: " ".join(HIDDEN),
    71: f"{generate_text(5, 19)} {' '.join(HIDDEN)}",
    80: f"{generate_text(70, 3)} between {generate_text(70, 3)}",
    81: "la " * 500,
    2**41: " ".join(generate_text(120_000, 901).split()[-50:]),
}


def find_exact_repeats(texts: dict[int, str]) -> dict[int, set[int]]:
    first_seen = {}
    repeated = {doc_id: set() for doc_id in texts}
    for doc_id, text in texts.items():
        words = split(text.lower())
        for start in range(len(words) - 49):
            source_id, source_start = first_seen.setdefault(
                b" ".join(words[start : start + 50]), (doc_id, start)
            )
            if source_id < doc_id or source_start + 50 <= start:
                repeated[doc_id].update(range(start, start + 50))
    return repeated


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_removes_only_exact_and_near_duplicate_passages(spark):
    input_rows = [*CORPUS.items(), *edge_case_rows()]
    texts = max_text_by_id(input_rows)
    expected = find_exact_repeats(texts)
    assert expected[71] and not expected[4] and not expected[5]
    expected |= {4: set(range(20, 140)), 5: set(range(89))}

    report = SubstringDedup().report(create_documents_df(spark, input_rows)).collect()
    assert sorted(row.doc_id for row in report) == list(texts)
    for doc_id, count, spans, text in report:
        removed = [pos for span in spans for pos in range(*span)]
        assert (doc_id, removed, count) == (
            doc_id,
            sorted(expected[doc_id]),
            len(removed),
        )
        remaining = [
            word
            for n, word in enumerate(split(texts[doc_id]))
            if n not in expected[doc_id]
        ]
        assert split(text) == remaining and (spans or (text or "") == texts[doc_id])


def find_near_repeats(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return ``(doc_id, position)`` for each word in a near-duplicate passage, by brute force."""
    inverted_index = defaultdict(list)
    repeated = set()
    for doc_id, text in texts.items():
        words = text.split()
        shingles = [" ".join(words[n : n + 5]) for n in range(len(words) - 4)]
        for start in range(len(words) - 49):
            current = set(shingles[start : start + 46])
            if any(
                (source_id < doc_id or source_start + 50 <= start)
                and shingles[start + 45] in candidate
                and len(current & candidate) / len(current | candidate) >= 0.8
                for source_id, source_start, candidate in inverted_index[
                    shingles[start]
                ]
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
            for shingle in current:
                inverted_index[shingle].append((doc_id, start, current))
    return repeated


def get_removed_positions(
    spark, dedup: SubstringDedup, texts: dict[int, str]
) -> set[tuple[int, int]]:
    repeats = dedup.repeats(create_documents_df(spark, texts.items())).collect()
    return {
        (doc_id, pos)
        for doc_id, spans in repeats
        for span in spans
        for pos in range(*span)
    }


def test_removes_chained_near_duplicates(spark):
    revisions = ((), (20,), (20, 40))
    chains = [
        [replace_words(generate_text(60, seed), *positions) for positions in revisions]
        for seed in range(100)
    ]
    texts = dict(enumerate([*sum(chains[:80], []), *map(" ".join, chains[80:])]))
    expected = find_near_repeats(texts)
    removed = get_removed_positions(spark, SubstringDedup(), texts)
    assert removed <= expected and len(removed) >= 0.998 * len(expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_finds_near_duplicate_clusters_across_tiles(spark):
    rng, variants = Random(1), []
    for seed in range(10):
        cluster = [generate_text(90, seed)]
        for _ in range(29):
            cluster.append(
                replace_words(rng.choice(cluster), *rng.sample(range(90), 2))
            )
        variants += cluster
    texts = dict(enumerate(rng.sample(variants, len(variants))))
    expected = find_near_repeats(texts)
    removed = get_removed_positions(spark, SubstringDedup(block_windows=4), texts)
    assert removed <= expected and len(removed) >= 0.998 * len(expected)


def test_multi_pass_search_matches_single_pass_and_drops_intermediate_tables(
    spark, scratch, monkeypatch
):
    revisions = ((), (20,), (20, 40))
    texts = dict(
        enumerate(
            replace_words(generate_text(60, n), *positions)
            for n in range(30)
            for positions in revisions
        )
    )
    single_pass = get_removed_positions(spark, SubstringDedup(hashes=3), texts)
    assert single_pass and len(scratch_table_sizes(scratch)) == 1

    monkeypatch.setattr("tierlake.llm.variants.ASKING_WINDOWS_PER_PASS", 1)
    assert get_removed_positions(spark, SubstringDedup(hashes=3), texts) == single_pass
    assert len(scratch_table_sizes(scratch)) == 2


def test_windows_are_computed_once_per_document(spark):
    hashed_count = spark.sparkContext.accumulator(0)

    class CountingDedup(SubstringDedup):
        def _windows(self, batches):
            for batch in batches:
                hashed_count.add(len(batch))
                yield from super()._windows([batch])

    texts = {1: PASSAGE, 2: PASSAGE, 3: generate_text(80, 4)}
    assert get_removed_positions(spark, CountingDedup(), texts) == {
        (2, pos) for pos in range(120)
    }
    assert hashed_count.value == len(texts)


def test_finds_exact_duplicates_without_shuffling_a_row_per_word(spark):
    texts = {n: generate_text(2_000, n // 2) for n in range(10)}
    with shuffles_of(spark) as shuffle_metrics:
        removed = get_removed_positions(spark, SubstringDedup(passage_words=200), texts)
    assert removed == {(n, pos) for n in range(1, 10, 2) for pos in range(2_000)}
    assert shuffle_metrics["rows"] < len(removed)


def test_removes_duplicates_of_texts_with_repeated_shingles(spark):
    periodic_texts = [
        " ".join((generate_text(n, n).split() * 50)[:50]) for n in range(1, 46)
    ]
    texts = dict(
        enumerate([*periodic_texts, *(f"once again {text}" for text in periodic_texts)])
    )
    expected = {
        (n, pos)
        for n, positions in find_exact_repeats(texts).items()
        for pos in positions
    }
    assert (
        expected and get_removed_positions(spark, SubstringDedup(), texts) == expected
    )


def test_reordered_shingles_count_as_duplicate(spark):
    words = generate_text(46, 5).split() * 2
    texts = {1: " ".join(words[:50]), 2: " ".join(words[20:70])}
    assert get_removed_positions(spark, SubstringDedup(), texts) == {
        (2, pos) for pos in range(50)
    }


def test_cut_preserves_columns_and_whitespace_and_drops_emptied_rows(spark):
    unchanged = [(1, f" {PASSAGE}\n"), (None, PASSAGE), (5, None), (6, "")]
    repeats = [(2, f"é  a\n{PASSAGE} b\tc "), (3, PASSAGE), (4, f"d \n{PASSAGE} ")]
    docs = create_documents_df(spark, unchanged + repeats + repeats)
    deduped_df = SubstringDedup().cut(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [*unchanged, (2, "é  a\nb\tc "), (4, "d")]
    )


def test_empty_input_returns_empty_report(spark):
    assert SubstringDedup().report(create_documents_df(spark, [])).isEmpty()


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_passage_belongs_to_exactly_one_min_hash_window(texts, width):
    tokens = mix64(np.array(sum(texts, [])))
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    _, centres, first_starts, last_starts = windows.compact_windows(
        tokens, offsets, width, hashes=1
    )
    covered = [
        (s, c)
        for c, a, b in zip(centres, first_starts, last_starts)
        for s in range(a, b + 1)
    ]
    passage_starts = [
        s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - width + 1)
    ]
    hashes = tokens * odd_multipliers(1)
    assert sorted(start for start, _ in covered) == passage_starts
    assert all(
        s <= c < s + width and hashes[c] == hashes[s : s + width].min()
        for s, c in covered
    )


@pytest.mark.parametrize("shares", [2, 4, 6])
def test_partitioning_hash_functions_yields_each_window_once(shares):
    inputs = mix64(np.arange(300) % 70), np.array([0, 100, 103, 300])
    parts = (
        windows.compact_windows(*inputs, 9, 6, slice(n, None, shares))
        for n in range(shares)
    )
    combined = [window for part in parts for window in zip(*part)]
    assert sorted(combined) == sorted(zip(*windows.compact_windows(*inputs, 9, 6)))


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=4, max_size=30)
)
def test_sliding_jaccard_matches_set_based_jaccard(pairs):
    left, right = np.array(pairs).T
    sets = [(set(left[n : n + 4]), set(right[n : n + 4])) for n in range(len(left) - 3)]
    expected = [len(a & b) / len(a | b) for a, b in sets]
    assert list(windows.sliding_jaccard(left, right, 4)) == expected
