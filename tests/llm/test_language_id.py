"""Tests for Kneser-Ney smoothing, held-out accuracy and rejection of unknown languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows
from tierlake.llm import language_id, queries
from tierlake.llm.corpus import DOCUMENTS

SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = {"aa": SYLLABLES, "bb": "ba ke lo mi ny ré st ti vu zo".split()}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(60, n, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(40)
    ]
    return create_documents_df(
        spark, [*rows, (None, None, "aa"), (1, "qqq", None), (2, "42", "cc")], SCHEMA
    )


@pytest.fixture(scope="module")
def models(spark, labelled):
    held_out_rows = [(n, generate_text(60, n), "aa") for n in range(40, 80)]
    held_out_rows += [
        (n, generate_text(60, n, LANGUAGES["bb"]), "bb") for n in range(40, 80)
    ]
    trained_models = language_id.train_language_models(labelled)
    return language_id.calibrate(
        trained_models,
        labelled.union(create_documents_df(spark, held_out_rows, SCHEMA)),
    )


def char_ngrams(text: str) -> list[str]:
    return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]


def test_probabilities_match_recursive_kneser_ney_definition(models):
    counts = {
        4: Counter(
            ngram
            for seed in range(40)
            for ngram in char_ngrams(generate_text(60, seed))
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        lower_order_prob = compute_probability(ngram[1:])
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        smoothed_count = (
            max(ngram_counts[ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * lower_order_prob
        )
        return (
            smoothed_count / sum(context_counts) if context_counts else lower_order_prob
        )

    ngrams, _ = language_id.extract_char_ngrams(pa.array(["Bakeli, 7 zaxé 語mo!"]))
    expected = list(map(compute_probability, char_ngrams("bakeli zaxé 語mo")))
    np.testing.assert_allclose(models.probabilities(ngrams)[0], expected, rtol=1e-5)


def test_pruned_model_probabilities_sum_to_one(labelled):
    pruned_models = language_id.train_language_models(labelled, max_grams=500)
    context = language_id.extract_char_ngrams(pa.array(["bake"]))[0][3] & np.uint64(
        2**48 - 1
    )
    continuations = context | np.arange(1, 2**16, dtype=np.uint64) << np.uint64(48)
    assert sum(len(table.hashes) for table in pruned_models.shares) == 500
    np.testing.assert_allclose(
        pruned_models.probabilities(continuations).sum(axis=1), 1, rtol=1e-5
    )


def test_labels_edge_case_rows_and_rejects_unknown_languages(spark, models):
    input_rows = [
        *edge_case_rows(),
        (1, generate_text(300, 99, LANGUAGES["bb"])),
        (2, "This is something else."),
    ]
    predictions = language_id.identify_languages(
        create_documents_df(spark, input_rows), models
    ).collect()
    expected = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in input_rows
    ]
    assert collect_sorted_rows(
        (row.doc_id, row.lang_pred in LANGUAGES) for row in predictions
    ) == collect_sorted_rows(expected)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all((row.lang_pred == "und") == (row.score == 0) for row in predictions)
    rows_by_id = {row.doc_id: row for row in predictions}
    assert (
        rows_by_id[1].lang_pred,
        rows_by_id[1].rejected,
        rows_by_id[2].rejected,
    ) == ("bb", False, True)
    assert rows_by_id[-7].lang_pred == "aa" and rows_by_id[-7].score > 0.99


def test_models_trained_on_small_corpus_accept_held_out_texts_in_same_language(
    spark, labelled
):
    held_out_df = create_documents_df(
        spark, [(n, generate_text(60, n)) for n in range(100, 300)]
    )
    trained_models = language_id.train_language_models(labelled)
    rejected_count, train_calibrated_rejected_count = (
        language_id.identify_languages(held_out_df, models).where("rejected").count()
        for models in (trained_models, language_id.calibrate(trained_models, labelled))
    )
    assert rejected_count <= 1 and train_calibrated_rejected_count > 50


def test_ties_resolve_to_first_language(spark, models):
    identical_models = language_id.LanguageModels(
        ["x", "y"], models.shares[:1] * 2, models.backoffs[:1] * 2
    )
    predictions_df = language_id.identify_languages(
        create_documents_df(spark, [(1, "bake")]), identical_models
    )
    assert predictions_df.first()[1:3] == ("x", 0.5)


def test_handles_empty_training_and_prediction_input(spark, models):
    empty_df = create_documents_df(spark, [], SCHEMA)
    untrained_models = language_id.calibrate(
        language_id.train_language_models(empty_df), empty_df
    )
    predictions_df = language_id.identify_languages(
        create_documents_df(spark, [(1, "bake")]), untrained_models
    )
    assert collect_sorted_rows(predictions_df) == [(1, "und", 0.0, None, True)]
    assert language_id.identify_languages(empty_df, models).isEmpty()


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    predictions_df = queries.predicted_languages(spark, sample_tables).where("held_out")
    held_out_pdf = predictions_df.join(
        DOCUMENTS.read(spark, sample_tables), "doc_id"
    ).toPandas()
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.98 and held_out_pdf.rejected.mean() < 0.02
