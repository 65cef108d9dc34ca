"""Test text metrics against reference implementations, and quality rule evaluation and ordering."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import create_documents_df, edge_case_rows, generate_text, split
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from tierlake.llm import quality, text_measures
from tierlake.llm.text_measures import Measured


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("ab é#\n\t\xa0", max_size=60), min_size=1, max_size=6))
def test_text_metrics_match_reference_implementations(texts):
    batch = pa.array(["a a a a", *texts])[1:]
    for i, text in enumerate(texts):
        words = split(text)
        lines = [line for line in text.split("\n") if split(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        starts = [
            start
            for start, trigram in enumerate(trigrams)
            if Counter(trigrams)[trigram] > 1
        ]
        expected = {
            text_measures.n_words: len(words),
            text_measures.word_chars: len(b"".join(words).decode()),
            text_measures.n_symbols: text.count("#"),
            text_measures.n_letters: sum(map(str.isalpha, text)),
            text_measures.n_dup_lines: len(lines) - len(set(lines)),
            text_measures.n_repeat_words: len(
                {start + n for start in starts for n in range(3)}
            ),
        }
        assert {metric: metric(batch)[i] for metric in expected} == expected


def test_each_rule_rejects_its_target_and_accepts_clean_text():
    clean = generate_text(200, 1)
    low_quality = {
        "too_short": generate_text(49, 2),
        "repeated_words": f"{clean} {clean}",
        "repeated_lines": f"{clean}\n" * 3,
        "symbols": clean.replace(" ", " | "),
        "exclamations": clean.replace(" ", "! "),
        "capitals": clean.upper(),
        "few_letters": " ".join(map(str, range(1_000, 1_100))),
        "short_words": " ".join(clean),
        "long_words": clean.replace(" ", "", 190) * 6,
    }
    for name, rule in quality.RULES.items():
        assert list(rule(Measured(pa.array([clean, low_quality[name]])))) == [
            False,
            True,
        ]


def test_later_rules_skip_rejected_texts():
    def second_rule(texts):
        assert texts.texts.to_pylist() == ["a b", "c d"]
        return np.array([False, True])

    rules = {
        "short": lambda texts: texts[text_measures.n_words] < 2,
        "picky": second_rule,
    }
    rejected_by = quality.find_first_rejecting_rule(
        Measured(pa.array(["a", "a b", "", "c d"])), rules
    )
    assert rejected_by.to_pylist() == ["short", None, "short", "picky"]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(digits: str, cost: int):
        def rejects(texts):
            sum(range(cost * 200_000))
            return np.array([text[-1] in digits for text in texts.texts.to_pylist()])

        return rejects

    rules = {
        "idle": make_rule("", 1),
        "costly": make_rule("56789", 200),
        "redundant": make_rule("0123", 8),
        "cheap": make_rule("0123", 1),
    }
    docs = create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(100)])
    assert list(quality.order_rules(docs, rules)) == [
        "cheap",
        "costly",
        "idle",
        "redundant",
    ]


def test_edge_case_rows_are_evaluated_and_filter_preserves_columns(spark):
    docs = create_documents_df(spark, edge_case_rows())
    quality_df = quality.evaluate_quality(docs, report=[text_measures.n_words]).drop(
        "rejected_by"
    )
    expected = [
        (doc_id, len(split(text)), len(split(text)) >= 50)
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(quality_df, expected)

    filtered_df = quality.drop_low_quality(docs)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        filtered_df, [row for row in docs.collect() if len(split(row.text)) >= 50]
    )


def test_invalid_utf8_bytes_count_as_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    quality_df = quality.evaluate_quality(docs, report=[text_measures.word_chars])
    assert collect_sorted_rows(quality_df.drop("rejected_by")) == [(1, 3, False)]


def test_empty_input_returns_empty_result(spark):
    assert quality.evaluate_quality(create_documents_df(spark, [])).isEmpty()
