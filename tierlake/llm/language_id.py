"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the character n-grams of all labelled texts and derives the smoothed weights. Each text
is assigned the language whose model gives it the lowest cross-entropy (bits per character).

An n-gram is packed into an integer with 16 bits per character and the last character in the highest
bits. A right shift therefore shortens its history, and masking off the top gives its context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    ceil,
    col,
    count_distinct,
    desc,
    element_at,
    exp,
    explode,
    expr,
    lit,
    log,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from tierlake.llm.arrays import (
    mix64,
    dictionary_encode,
    lengths_to_offsets,
    reduce_lists,
    rebatch_by_size,
)
from tierlake.llm.corpus import stored, sanitized_text
from tierlake.llm.words import code_points, is_letter
from tierlake.operators.joins import join_dimension

ORDER = 4
UNDETERMINED = "und"
_BITS = 16
_CHUNK_BYTES = 1 << 21
_TEMPERATURES = tuple(2.0**power for power in range(-3, 5))
# Bin width of the cross-entropy histogram, in bits per character.
_ENTROPY_STEP = 0.05


@dataclass(frozen=True)
class HashArray:
    """Weights sorted by key hash, for lookup by binary search."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "HashArray":
        """Build the lookup table. ``keys`` must be non-empty and distinct."""
        order = np.argsort(mix64(keys))
        return cls(mix64(keys)[order], weights[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the weight of each hash, or ``default`` if it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.weights[indices], default)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language discounted n-gram probabilities (``shares``) and context backoff weights.

    ``temperature`` scales cross-entropy differences when converting them to probabilities.
    ``limits`` holds each language's cross-entropy threshold, above which a text is rejected.
    """

    languages: list[str]
    shares: list[HashArray]
    backoffs: list[HashArray]
    temperature: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | preceding characters) for each language and n-gram."""
        result = np.full((len(self.languages), len(ngrams)), 2.0**-_BITS)
        for order in range(1, ORDER + 1):
            suffixes = ngrams >> np.uint64(_BITS * (ORDER - order))
            hashes, ngram_idx = np.unique(mix64(suffixes), return_inverse=True)
            contexts, context_idx = np.unique(
                mix64(suffixes & _context_mask(order)), return_inverse=True
            )
            for row, discounted_probs, backoffs in zip(
                result, self.shares, self.backoffs
            ):
                row *= backoffs.get(contexts, 1.0)[context_idx]
                row += discounted_probs.get(hashes, 0.0)[ngram_idx]
        return result


def train_language_models(
    labelled_docs: DataFrame,
    discount: float = 0.75,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.005,
) -> LanguageModels:
    """Train and calibrate a model for each ``lang`` on all of its texts.

    Rows with a null language are ignored. The models are sent to every executor, so they are pruned
    to at most ``max_grams`` n-grams in total, keeping those with the highest relative frequency in
    their language. The pruned mass backs off to lower orders, so probabilities still sum to 1.

    Models overfit their training data, so calibration uses two-fold cross-validation: each text is
    scored by models trained on the other fold, which contains none of its exact duplicates.
    """
    fold = col("half")
    texts = _select_labelled_texts(labelled_docs).withColumn(
        "half", xxhash64("text") > 0
    )
    fold_counts = stored(
        texts.mapInArrow(
            _count_ngrams, "lang string, half boolean, gram bigint, count bigint"
        )
        .groupBy("lang", fold, "gram")
        .agg(F.sum("count").alias("count"))
    )
    total_counts = stored(
        fold_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    histogram = []
    for is_held_out in (fold, ~fold):
        fold_models = _fit_smoothed_models(
            fold_counts.filter(~is_held_out).drop("half"), discount, max_grams
        )
        histogram += _compute_entropy_histogram(fold_models, texts.filter(is_held_out))
    return _calibrate_from_histogram(
        _fit_smoothed_models(total_counts, discount, max_grams),
        histogram,
        false_rejection_rate,
    )


def calibrate(
    models: LanguageModels,
    labelled_docs: DataFrame,
    false_rejection_rate: float = 0.005,
) -> LanguageModels:
    """Return the models with temperature and thresholds calibrated on held-out labelled texts.

    The temperature is chosen to minimize log loss. Each language's rejection threshold is the
    ``1 - false_rejection_rate`` quantile of the cross-entropy of its own texts.
    """
    histogram = _compute_entropy_histogram(
        models, _select_labelled_texts(labelled_docs)
    )
    return _calibrate_from_histogram(models, histogram, false_rejection_rate)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row.

    ``score`` is the posterior probability of the predicted language among the trained ones, and
    ``rejected`` means the cross-entropy exceeds that language's threshold. Ties are broken by
    language name. Texts that are null or have no letters are rejected as ``und`` with score 0, as
    are all texts if no language was trained. Texts are never truncated. Duplicate rows and rows
    with a null id are kept.
    """
    min_entropy = array_min("entropies")
    is_scorable = (col("length") > 0) & (size("entropies") > 0)
    thresholds = [
        models.limits.get(language, math.inf) for language in models.languages
    ]

    def get_for_prediction(values: list) -> Column:
        return F.get(
            lit(values), (array_position("entropies", min_entropy) - 1).cast("int")
        )

    return _with_cross_entropies(docs, models, "doc_id").select(
        "doc_id",
        when(is_scorable, get_for_prediction(models.languages))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_scorable, _posterior(min_entropy, models.temperature))
        .otherwise(0.0)
        .alias("score"),
        when(is_scorable, min_entropy).alias("cross_entropy"),
        when(is_scorable, min_entropy > get_for_prediction(thresholds))
        .otherwise(True)
        .alias("rejected"),
    )


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and after each word, with per-text offsets.

    Letters are lowercased, and each run of non-letters is collapsed into a single space.
    """
    padding = ORDER - 1
    points, offsets = code_points(
        [f"{' ' * padding}{text.lower()} " for text in texts.to_pylist()]
    )
    letter_mask = is_letter(points)
    symbols = np.where(letter_mask, points, ord(" ")).astype("<u2")
    # Map letters that exceed 16 bits into the surrogate range, which holds no real characters.
    non_bmp_idx = np.flatnonzero(letter_mask & (points >= 1 << _BITS))
    symbols[non_bmp_idx] = 0xD800 + points[non_bmp_idx] % 0x800
    target_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask = target_mask.copy()
    keep_mask[offsets[:-1, None] + np.arange(padding)] = True
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(len(symbols) - padding, "<u8", symbols, strides=symbols.strides)
    return ngrams[target_mask[keep_mask][padding:]], lengths_to_offsets(
        reduce_lists(np.add, target_mask, offsets)
    )


def _select_labelled_texts(labelled_docs: DataFrame) -> DataFrame:
    return labelled_docs.select(col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, fold in product(batch["lang"].unique(), batch["half"].unique()):
            group_mask = pc.and_(
                pc.equal(batch["lang"], language), pc.equal(batch["half"], fold)
            )
            for rows in rebatch_by_size([batch.filter(group_mask)], _CHUNK_BYTES):
                ngrams, _ = extract_char_ngrams(rows["text"])
                ngrams, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                labels = [pa.repeat(label, len(ngrams)) for label in (language, fold)]
                yield pa.record_batch(
                    [*labels, ngrams, counts], ["lang", "half", "gram", "count"]
                )


def _fit_smoothed_models(
    ngram_counts: DataFrame, discount: float, max_grams: int
) -> LanguageModels:
    """Fit Kneser-Ney models from the ``count`` of each highest-order ``gram`` per ``lang``."""
    count, order = col("count"), col("order")
    # Lower orders use continuation counts: the number of distinct preceding characters.
    continuation_counts = (
        ngram_counts.select(
            "lang", "gram", explode(lit(list(range(1, ORDER)))).alias("order")
        )
        .withColumn("gram", expr(f"gram >>> {_BITS} * ({ORDER - 1} - order)"))
        .groupBy("lang", order, shiftrightunsigned("gram", _BITS).alias("suffix"))
        .agg(count_distinct("gram").alias("count"))
        .withColumnRenamed("suffix", "gram")
    )
    ngrams = stored(
        continuation_counts.unionByName(ngram_counts.withColumn("order", lit(ORDER)))
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(
        "lang", expr(f"gram & ((1L << {_BITS} * (order - 1)) - 1)")
    )
    discounted_probs = ngrams.withColumn(
        "share", (count - discount) / F.sum(count).over(context_window)
    )
    totals = ngrams.groupBy("lang", order).agg(F.sum(count).alias("total"))
    weights = stored(join_dimension(discounted_probs, totals, ["lang", "order"]))
    if weights.count() > max_grams:
        sort_keys = [desc(count / col("total")), "lang", "gram"]
        weights = weights.orderBy(*sort_keys).limit(max_grams)
    return _build_models(weights.select("lang", "order", "gram", "share").toArrow())


def _compute_entropy_histogram(models: LanguageModels, texts: DataFrame) -> list[Row]:
    """Return the text count and per-temperature log loss by language and cross-entropy bin."""
    if not models.languages:
        return []
    label_position = array_position(lit(models.languages), col("lang")).cast("int")
    label_entropy = element_at("entropies", label_position)
    losses = (
        F.sum(-log(_posterior(label_entropy, temperature) + 1e-9))
        for temperature in _TEMPERATURES
    )
    return (
        _with_cross_entropies(
            texts.filter(col("lang").isin(models.languages)), models, "lang"
        )
        .filter(col("length") > 0)
        .groupBy("lang", ceil(label_entropy / _ENTROPY_STEP).alias("step"))
        .agg(F.count("*").alias("texts"), array(*losses).alias("losses"))
        .collect()
    )


def _calibrate_from_histogram(
    models: LanguageModels, histogram: list[Row], false_rejection_rate: float
) -> LanguageModels:
    if not histogram:
        return models
    thresholds = {}
    for language in {row.lang for row in histogram}:
        bins, counts = zip(
            *sorted(row[1:3] for row in histogram if row.lang == language)
        )
        quantile_idx = np.searchsorted(
            np.cumsum(counts), (1 - false_rejection_rate) * sum(counts)
        )
        thresholds[language] = bins[quantile_idx] * _ENTROPY_STEP
    best_idx = np.argmin(np.sum([row.losses for row in sorted(histogram)], axis=0))
    return replace(models, temperature=_TEMPERATURES[best_idx], limits=thresholds)


def _context_mask(order: int | np.ndarray) -> np.ndarray:
    return (np.uint64(1) << np.uint64(_BITS * (order - 1))) - np.uint64(1)


def _build_models(weights: pa.Table) -> LanguageModels:
    models = LanguageModels(sorted(weights["lang"].unique().to_pylist()), [], [])
    for language in models.languages:
        lang_weights = weights.filter(pc.equal(weights["lang"], language)).sort_by(
            "gram"
        )
        ngrams = lang_weights["gram"].to_numpy().view(np.uint64)
        probs = lang_weights["share"].to_numpy()
        context_idx, contexts = dictionary_encode(
            ngrams & _context_mask(lang_weights["order"].to_numpy())
        )
        models.shares.append(HashArray.of(ngrams, probs))
        models.backoffs.append(
            HashArray.of(contexts.to_numpy(), 1 - np.bincount(context_idx, probs))
        )
    return models


def _with_cross_entropies(
    docs: DataFrame, models: LanguageModels, key: str
) -> DataFrame:
    """Return each row's key, text ``length`` and cross-entropy (bits/character) per language."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_size(batches, _CHUNK_BYTES):
            ngrams, offsets = extract_char_ngrams(rows["text"])
            ngram_idx, distinct_ngrams = dictionary_encode(ngrams)
            bits = np.zeros((len(rows), len(models.languages)))
            for lang_bits, ngram_bits in zip(
                bits.T, -np.log2(models.probabilities(distinct_ngrams.to_numpy()))
            ):
                lang_bits += reduce_lists(
                    np.add, ngram_bits.take(ngram_idx), offsets, 0.0
                )
            length = np.diff(offsets)
            entropies = list(bits / np.maximum(length, 1)[:, None])
            yield pa.record_batch(
                {key: rows[key], "length": length, "entropies": entropies}
            )

    texts = docs.select(key, sanitized_text())
    key_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        score_batches, f"{key} {key_type}, length bigint, entropies array<double>"
    )


def _posterior(entropy: Column, temperature: float) -> Column:
    """Return the softmax posterior of the language with the given cross-entropy.

    Characters are far from independent, so logits scale with the square root of the text length.
    """
    scale = sqrt("length") / temperature
    return 1 / aggregate(
        "entropies",
        lit(0.0),
        lambda acc, other_entropy: acc + exp((entropy - other_entropy) * scale),
    )
