"""Test the string kernel, and toxicity detection on obfuscated insults and held-out documents."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import create_documents_df, edge_case_rows, generate_text
from tierlake.llm import queries, toxicity
from tierlake.llm.corpus import LABELS
from tierlake.llm.string_kernel import GAP_DECAY, MAX_GAPS, NystroemApproximation
from tierlake.sources.tables import create_small_dataframe

# These insults are made up for the tests.
INSULTS = ["dworfhead", "jackwyd", "chodfish"]


def train_model(
    spark, texts: list, labels: list, **sample_limits
) -> toxicity.ToxicityModel:
    labels_df = create_small_dataframe(spark, labels, "doc_id bigint, toxic int")
    return toxicity.train_toxicity_model(
        create_documents_df(spark, texts), labels_df, **sample_limits
    )


@pytest.fixture(scope="module")
def model(spark):
    clean = [f"{generate_text(12, seed)}." for seed in range(200)]
    toxic = [
        f"{generate_text(6, seed)} {INSULTS[seed % 3]} {generate_text(5, -seed)}."
        for seed in range(200, 260)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(260)]
    edge_case_labels = [
        (None, 1),
        (2**40, 0),
        (2**40 + 1, None),
        (-7, 0),
        (-7, 0),
        (12_345, 1),
    ]
    return train_model(
        spark, [*enumerate(clean + toxic), *edge_case_rows()], labels + edge_case_labels
    )


def test_kernel_and_nystroem_approximation_match_gapped_subsequence_reference():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if (gaps := c - a - 2) <= MAX_GAPS:
                weights[padded[a] + padded[b] + padded[c]] += GAP_DECAY**gaps
        return weights

    words = ["cart", "cat", "banana", "a", "émigré", "cataract"]
    vectors = list(map(extract_features, words))
    products = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    expected = products / np.sqrt(np.outer(products.diagonal(), products.diagonal()))
    nystroem = NystroemApproximation(words)
    coordinates = nystroem.coordinates(words)
    np.testing.assert_allclose(nystroem.kernel(words), expected, atol=1e-5)
    np.testing.assert_allclose(coordinates @ coordinates.T, expected, atol=1e-5)


@pytest.mark.parametrize(
    "insult",
    [
        "dworfhead",
        "JACKWYD!",
        "chod-fish",
        "c.h.o.d.f.i.s.h",
        "j a c k w y d",
        "dwoxrfhead",
    ],
)
def test_detects_single_obfuscated_insult_in_long_text(model, insult):
    text = generate_text(3_000, 1)
    clean_score, toxic_score = model.scores(pa.array([text, f"{text} {insult} {text}"]))
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    input_rows = [*edge_case_rows(), (1, f"{generate_text(120_000, 2)} jackwyd")]
    scores = toxicity.score_toxicity(
        create_documents_df(spark, input_rows), model
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert all(
        0 <= score <= 1 and (score >= 0.7) == (doc_id == 1) for doc_id, score in scores
    )
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_falls_back_to_capped_sample_prior_when_a_class_is_missing(spark):
    texts = [(n, f"text {n}") for n in range(10)]
    labels = [(n, 0) for n in range(10)]
    capped_model = train_model(
        spark, texts, labels, rows_per_class=5, bytes_per_class=20
    )
    assert list(capped_model.scores(pa.array(["any", ""]))) == pytest.approx(
        [1 / 5, 1 / 5]
    )
    assert list(train_model(spark, [], []).scores(pa.array(["any"]))) == [0.5]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_tables):
    scored = queries.toxicity_scores(spark, sample_tables).where("held_out")
    held_out = scored.join(LABELS.read(spark, sample_tables), "doc_id").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.75
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03
