"""Toxicity scoring with a string-kernel support vector machine (SVM).

A sentence is scored by its most toxic word and a text by its top few, so toxic words are not
diluted in long texts. To handle obfuscation, spaced-out letters are joined, marks inside a word are
skipped, and the kernel tolerates inserted letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tierlake.llm.arrays import (
    dictionary_encode,
    parent_indices,
    reduce_lists,
    rebatch_by_size,
    runs,
)
from tierlake.llm.corpus import stored, select_texts
from tierlake.llm.string_kernel import KernelMachine, NystroemApproximation
from tierlake.llm.words import Words

_CHUNK_BYTES = 1 << 23
_SENTENCE_END = r"[.!?]\s+|\n"
_FIT_ITERATIONS = 3
_NEGATIVES_PER_FIT = 1_000
_COST = 10.0
# Assumed likelihood ratio of an insult appearing in toxic versus clean text.
_INSULT_ODDS = 100
_STEM_LENGTHS = (4, 5, 6, 7)
_TOP_K_WORDS = 2
# Padding margin for texts with too few words, well on the clean side of the decision boundary.
_MISSING_WORD_MARGIN = -2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM with a logistic calibration that maps a text's top margins to a probability."""

    machine: KernelMachine
    slopes: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        word_ids, vocabulary, offsets = _index_words(texts)
        top_margins = _top_margins(self.machine.margins(vocabulary)[word_ids], offsets)
        return _logistic((top_margins * self.slopes).sum(axis=1) + self.intercept)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_000,
    bytes_per_class: int = 16 << 20,
    num_landmarks: int = 512,
) -> ToxicityModel:
    """Train on sentences or documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    The model is fitted on whole texts, sampled by hash up to ``rows_per_class`` rows and
    ``bytes_per_class`` bytes per label. Null labels and ids are ignored, an id with both labels is
    toxic, and duplicate texts count once. Unless both classes contain words, every text gets the
    same score: the smoothed fraction of toxic texts.
    """
    sample = _sample_training_texts(docs, labels, rows_per_class, bytes_per_class)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy() == 1
    sentences = pc.split_pattern_regex(texts, _SENTENCE_END)
    word_ids, vocabulary, sentence_offsets = _index_words(sentences.flatten())
    text_offsets = sentence_offsets[sentences.offsets.to_numpy()]
    if len(set(is_toxic[np.diff(text_offsets) > 0])) < 2:
        constant_svm = KernelMachine(np.zeros(0, int), np.zeros(0), 0.0)
        prior_odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
        return ToxicityModel(constant_svm, np.zeros(_TOP_K_WORDS), np.log(prior_odds))
    svm, margins = _fit_on_sentences(
        word_ids, vocabulary, sentence_offsets, text_offsets, is_toxic, num_landmarks
    )
    return ToxicityModel(
        svm,
        *_fit_platt_scaling(_top_margins(margins[word_ids], text_offsets), is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, without a shuffle.

    Long texts are not truncated. A null or empty text scores as clean. Duplicate rows and rows
    with a null id are scored like any other, and identical texts get the same score.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample texts per class. Ids are sampled first, so only the sampled texts are shuffled."""
    label_col = col("toxic").cast("int")
    texts = select_texts(docs)
    labelled = stored(
        labels.filter(label_col.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    clean_ids, toxic_ids = (
        labelled.filter(label_col == label).orderBy(xxhash64("doc_id")).limit(max_rows)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(clean_ids.union(toxic_ids)), "doc_id")
    sampled = stored(
        sampled.select(
            xxhash64(label_col, "text").alias("draw"), label_col, "text"
        ).distinct()
    )
    class_filters = []
    for label in (0, 1):
        sizes = sampled.filter(label_col == label).select(
            "draw", octet_length("text").alias("bytes")
        )
        sizes = sizes.filter(col("bytes") <= max_bytes).orderBy("draw").take(max_rows)
        cumulative_bytes = accumulate(row.bytes for row in sizes)
        sample_hashes = [
            row.draw
            for row, total in zip(sizes, cumulative_bytes)
            if total <= max_bytes
        ]
        class_filters.append(
            (label_col == label) & (col("draw") <= max(sample_hashes, default=None))
        )
    return sampled.filter(class_filters[0] | class_filters[1]).toArrow().sort_by("draw")


def _index_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the word ids, the lowercase vocabulary and each text's offset."""
    words = Words(pc.utf8_lower(texts))
    tokens = pc.ascii_trim(words.strings(), ".,;:!?")
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    is_boundary = np.ones(len(tokens) + 1, bool)
    is_boundary[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_boundary[words.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_ids, vocabulary = dictionary_encode(
        pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), "")
    )
    return (
        word_ids,
        vocabulary.to_numpy(zero_copy_only=False),
        np.searchsorted(bounds, words.offsets),
    )


def _fit_on_sentences(
    word_ids: np.ndarray,
    vocabulary: np.ndarray,
    sentence_offsets: np.ndarray,
    text_offsets: np.ndarray,
    is_toxic: np.ndarray,
    num_landmarks: int,
) -> tuple[KernelMachine, np.ndarray]:
    """Alternate between labelling sentences and fitting the SVM (Andrews et al., 2003).

    Every sentence in a clean text is negative. In a toxic text, the top-scoring sentence is
    positive, as is any with a word significantly associated with the label. Each sentence is
    represented by its top-scoring word. Hard negatives are added to the training set and the
    landmarks as they approach the decision boundary.
    Returns the SVM and its margin for each word in the vocabulary.
    """
    text_idx = parent_indices(text_offsets)
    word_scores = _log_likelihood_ratios_with_stems(
        word_ids, vocabulary, text_idx, is_toxic
    )
    is_significant = word_scores > np.log(len(vocabulary))
    clean_words = word_ids[~is_toxic[text_idx]]
    negatives = _top_k_words(
        np.unique(clean_words), np.bincount(clean_words), _NEGATIVES_PER_FIT
    )
    for _ in range(_FIT_ITERATIONS):
        positions = _argmax_per_list(word_scores[word_ids], sentence_offsets)
        top_words = word_ids[positions]
        in_toxic_text = is_toxic[text_idx[positions]]
        is_selected = is_significant[top_words]
        is_selected[
            _argmax_per_list(word_scores[top_words], runs(text_idx[positions]))
        ] = True
        positives, counts = np.unique(
            top_words[in_toxic_text & is_selected], return_counts=True
        )
        negative_candidates = np.setdiff1d(top_words[~in_toxic_text], negatives)
        negatives = np.append(
            negatives,
            _top_k_words(negative_candidates, word_scores, _NEGATIVES_PER_FIT),
        )

        top_positives = positives[
            np.argsort(-counts, kind="stable")[: num_landmarks // 2]
        ]
        landmarks = np.append(
            top_positives,
            _top_k_words(negatives, word_scores, num_landmarks - len(top_positives)),
        )
        examples = [(word, -1, 1.0) for word in vocabulary[negatives]]
        for toxic_word, count in zip(vocabulary[positives], counts):
            examples.append((toxic_word, 1, count))
            examples += [
                (variant, 1, count / len(toxic_word))
                for variant in _generate_gap_variants(toxic_word)
            ]
        words, labels, weights = zip(*examples)
        svm = KernelMachine.fit(
            NystroemApproximation(vocabulary[landmarks]),
            words,
            np.array(labels),
            _COST * np.array(weights),
        )
        word_scores = svm.margins(vocabulary)
    return svm, word_scores


def _log_likelihood_ratios_with_stems(
    word_ids: np.ndarray,
    vocabulary: np.ndarray,
    text_idx: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return each word's log-likelihood ratio or, if positive, the maximum over it and its stems."""
    in_toxic_text = is_toxic[text_idx]
    contexts = np.stack([text_idx, np.roll(word_ids, 1), np.roll(word_ids, -1)])
    max_ratios = word_ratios = _log_likelihood_ratios(word_ids, contexts, in_toxic_text)
    words = pa.array(vocabulary)
    for stem_length in _STEM_LENGTHS:
        stem_ids, _ = dictionary_encode(pc.utf8_slice_codeunits(words, 0, stem_length))
        stem_ids = 2 * stem_ids + (pc.utf8_length(words).to_numpy() > stem_length)
        stem_ratios = _log_likelihood_ratios(
            stem_ids[word_ids], contexts, in_toxic_text
        )[stem_ids]
        max_ratios = np.where(
            word_ratios > 0, np.maximum(max_ratios, stem_ratios), word_ratios
        )
    return max_ratios


def _log_likelihood_ratios(
    term_ids: np.ndarray, contexts: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return each term's log-likelihood ratio of being an insult versus an ordinary term.

    A term's count is capped by its number of distinct texts and of distinct neighbours on either
    side, so near-duplicates of a toxic text do not inflate the scores of all its words.
    """
    num_bins = 2 * (term_ids.max() + 1)
    context_counts = []
    for context in contexts:
        pairs = np.sort(context * num_bins + 2 * term_ids + in_toxic_text)
        context_counts.append(
            np.bincount(pairs[runs(pairs)[:-1]] % num_bins, minlength=num_bins)
        )
    term_counts = np.min(context_counts, axis=0).reshape(-1, 2)
    class_priors = term_counts.sum(axis=0) / term_counts.sum()
    return term_counts @ np.log(
        np.array([1, _INSULT_ODDS]) / (class_priors @ [1, _INSULT_ODDS])
    )


def _top_margins(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row per text with its largest word margins, in descending order."""
    margins = np.maximum(margins, _MISSING_WORD_MARGIN)
    top_margins = []
    for _ in range(_TOP_K_WORDS):
        top_margins.append(
            reduce_lists(np.maximum, margins, offsets, _MISSING_WORD_MARGIN)
        )
        margins[_argmax_per_list(margins, offsets)] = _MISSING_WORD_MARGIN
    return np.column_stack(top_margins)


def _generate_gap_variants(word: str) -> list[str]:
    """Return up to 16 variants of the word, each with a rare letter inserted at one position."""
    positions = range(1, len(word), len(word) // 16 + 1)
    return [
        f"{word[:pos]}\N{LATIN LETTER GLOTTAL STOP}{word[pos:]}" for pos in positions
    ]


def _top_k_words(word_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")[:k]]


def _argmax_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each non-empty list."""
    list_idx = parent_indices(offsets)
    positions = np.flatnonzero(
        values == reduce_lists(np.maximum, values, offsets, 0.0)[list_idx]
    )
    return positions[runs(list_idx[positions])[:-1]]


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit slopes and an intercept by logistic regression on smoothed labels (Platt, 1999)."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(features.shape[1])
    penalty = np.diag([1.0] * _TOP_K_WORDS + [0.01])
    for _ in range(50):
        probs = _logistic(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        coefs -= np.linalg.solve(
            hessian, (probs - targets) @ features + penalty @ coefs
        )
    return coefs[:-1], float(coefs[-1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
