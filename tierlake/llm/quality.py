"""Rejecting low-quality documents by a cascade of rules.

Each rule sees only the documents that the rules before it let through. The order is worked out on
a sample, so that cheap rules that reject much come first. It changes the cost, never the verdict.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tierlake.llm.arrays import rebatch_by_size
from tierlake.llm.corpus import sanitized_text
from tierlake.llm.text_measures import (
    Measure,
    Measured,
    dup_line_chars,
    n_capitals,
    n_exclamations,
    n_letters,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)

Rules = Mapping[str, Callable[[Measured], np.ndarray]]
"""Rules by name. Each says which texts of a batch it rejects."""

RULES: Rules = {
    "too_short": lambda text: text[n_words] < 50,
    "repeated_words": lambda text: 2 * text[n_repeat_words] > text[n_words],
    "repeated_lines": lambda text: 2 * text[dup_line_chars] > text[word_chars],
    "symbols": lambda text: 4 * text[n_symbols] > text[n_words],
    "exclamations": lambda text: 4 * text[n_exclamations] > text[n_words],
    "capitals": lambda text: 2 * text[n_capitals] > text[word_chars],
    "few_letters": lambda text: 2 * text[n_letters] < text[word_chars],
    "short_words": lambda text: text[word_chars] < 2 * text[n_words],
    "long_words": lambda text: text[word_chars] > 15 * text[n_words],
}


def evaluate_quality(
    docs: DataFrame, rules: Rules = RULES, report: Sequence[Measure] = ()
) -> DataFrame:
    """Per row: ``doc_id``, the measures to ``report``, ``rejected_by`` and ``kept``.

    ``rejected_by`` names the first rule of the cascade that fired; where several would, it depends
    on the measured order. A null or empty text has 0 in every measure, and so is too short. Texts
    of any length are measured whole. Repeated rows and rows without an id are judged like others.
    """
    verdict = _apply_rule_cascade(order_rules(docs, rules), report).alias("verdict")
    judged = docs.select("doc_id", verdict).select("doc_id", "verdict.*")
    return judged.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns. Nothing is shuffled."""
    return docs.filter(
        _apply_rule_cascade(order_rules(docs, rules), ())["rejected_by"].isNull()
    )


def order_rules(
    docs: DataFrame, rules: Rules = RULES, sample_rows: int = 1_000
) -> Rules:
    """The rules by rejections per second, on a sample of about ``sample_rows`` documents.

    A rule is credited only with documents that no rule before it rejects, so of two rules that
    catch the same junk only the cheaper one moves ahead. Ties go to the cheaper rule.
    """

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in rebatch_by_size(batches):
            for name, rule in rules.items():
                start = time.thread_time()
                rejected = rule(Measured(portion["text"]))
                seconds = time.thread_time() - start
                yield pa.record_batch(
                    {"rule": [name], "seconds": [seconds], "rejects": [rejected]}
                )

    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(sanitized_text()).sample(share, seed=0).repartition(1)
    trials = sample.mapInArrow(
        try_all, "rule string, seconds double, rejects array<boolean>"
    )
    cost = dict.fromkeys(rules, 1e-9)
    rejects = {name: [] for name in rules}
    for name, seconds, rejected in trials.collect():
        cost[name] += seconds
        rejects[name] += rejected

    ordered, credit = {}, {name: set(np.flatnonzero(rejects[name])) for name in rules}
    while credit:
        best = max(
            credit, key=lambda name: (len(credit[name]) / cost[name], -cost[name])
        )
        ordered[best], gone = rules[best], credit.pop(best)
        credit = {name: rejected - gone for name, rejected in credit.items()}
    return ordered


def find_first_rejecting_rule(texts: Measured, rules: Rules) -> pa.Array:
    """For each text, the first rule that rejects it, or null. Later rules never see that text."""
    verdicts = np.full(len(texts.texts), None)
    waiting = np.arange(len(verdicts))
    for name, rule in rules.items():
        if len(waiting) and (rejected := rule(texts)).any():
            verdicts[waiting[rejected]] = name
            waiting = waiting[~rejected]
            texts = texts.only(~rejected)
    return pa.array(verdicts, pa.string())


def _apply_rule_cascade(rules: Rules, report: Sequence[Measure]) -> Column:
    fields = [
        *(f"{measure.__name__} bigint" for measure in report),
        "rejected_by string",
    ]

    @arrow_udf(", ".join(fields))
    def cascade(texts: pa.Array) -> pa.Array:
        verdicts = []
        for portion in rebatch_by_size([pa.record_batch({"text": texts})]):
            measured = Measured(portion["text"])
            columns = {measure.__name__: measured[measure] for measure in report}
            columns["rejected_by"] = find_first_rejecting_rule(measured, rules)
            verdicts.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(verdicts)

    # Spark would otherwise copy the call into every filter and projection that uses its result.
    return cascade.asNondeterministic()(sanitized_text())
