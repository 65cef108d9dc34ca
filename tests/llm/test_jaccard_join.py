"""Check that the LSH forest finds the same similar pairs as brute force and counts each once."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.made_up import (
    max_text_by_id,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    split,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tierlake.llm.arrays import mix64
from tierlake.llm.classes import merge_duplicate_clusters
from tierlake.llm.jaccard_join import JaccardJoin
from tierlake.llm.lsh_forest import LshForest, LshTries
from tierlake.sources.tables import create_small_dataframe


def build_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate documents.

    Includes a dense cluster around the similarity threshold, exact duplicates, a transitive chain,
    and pairs at and just below the threshold.
    """
    rng = Random(1)
    cluster_text = generate_text(150, 1)
    chain_words = generate_text(400, 2).split()
    boundary_text = generate_text(54, 3)
    texts = [
        replace_words(cluster_text, *rng.sample(range(150), rng.randint(1, 3)))
        for _ in range(60)
    ]
    texts += [cluster_text] * 30 + [
        cluster_text.upper().replace(" ", "\n "),
        "two words",
        "two words too",
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 200, 10)]
    texts += [
        boundary_text,
        " ".join(boundary_text.split()[:44]),
        " ".join(boundary_text.split()[11:]),
    ]
    texts += [generate_text(80, seed) for seed in range(10, 30)] + [
        "la " * 9,
        "la " * 90,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (999, replace_words(generate_text(120_000, 901), 5, 119_000)),
    ]


def brute_force_similar_pairs(texts: dict[int, str]) -> dict[tuple[int, int], float]:
    shingles = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, text in texts.items()
        if (words := split(text.lower()))
    }
    intersection_sizes = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarities = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_components(doc_ids, edges) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in doc_ids}
    while unmerged_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_clusters_and_degrees_match_brute_force_with_small_blocks(spark):
    texts = max_text_by_id(build_corpus())
    similar_pairs = brute_force_similar_pairs(texts)
    degrees = Counter(doc_id for pair in similar_pairs for doc_id in pair)
    expected = [
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in reference_components(texts, similar_pairs).items()
    ]
    assert 0.8 in similar_pairs.values()
    assert_same_rows(
        JaccardJoin(block_docs=8).classes(create_documents_df(spark, build_corpus())),
        expected,
    )


def test_lists_each_pair_of_canonical_documents_once(spark):
    pairs_df, membership_df = JaccardJoin().pairs(
        create_documents_df(spark, build_corpus())
    )
    texts = max_text_by_id(build_corpus())
    canonical_ids = dict(membership_df.collect())
    similar_pairs = brute_force_similar_pairs(
        {
            doc_id: text
            for doc_id, text in texts.items()
            if canonical_ids[doc_id] == doc_id
        }
    )
    assert_same_rows(
        pairs_df, [(*pair, similarity) for pair, similarity in similar_pairs.items()]
    )
    assert all(
        split(texts[a].lower()) == split(texts[b].lower())
        for a, b in canonical_ids.items()
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 4)
    input_rows = [
        (3, text),
        *[(2, replace_words(text, 9))] * 2,
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = create_documents_df(spark, input_rows)
    deduplicated_df = JaccardJoin().drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), input_rows[2:])


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("recall, depth", [(0.7, 8), (0.95, 5), (0.995, 3)])
def test_uses_longest_prefix_that_meets_target_recall(recall, depth):
    forest = LshForest(trees=8, recall=recall)
    matches = []
    for trial in range(400):
        hashes = mix64(100 * trial + np.r_[0:90, 10:100])
        tries = LshTries(
            forest.labels(hashes, np.array([0, 90, 180])), np.array([0]), np.array([1])
        )
        matches.append(
            tries.search(forest, np.array([[True]]), np.array([[0.8]])).item()
        )
    assert forest.shortest_prefix(0.8) == depth
    assert np.mean(matches) == pytest.approx(1 - (1 - 0.8**depth) ** 8, abs=0.05)


def test_merges_clusters_in_shuffled_chain_and_star_with_high_id_hub(spark):
    chain = Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 70))]
    edges_df = create_small_dataframe(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        "doc_id bigint, leader bigint",
    )
    components = reference_components(range(100), edges)
    assert collect_sorted_rows(
        merge_duplicate_clusters(edges_df)
    ) == collect_sorted_rows(item for item in components.items() if item[0] > item[1])
