"""Vectorized per-text statistics, each computed over a batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import dictionary_encode, parent_indices, reduce_lists
from tierlake.llm.words import Words, code_points, is_letter, utf8_bytes


def n_words(texts: pa.Array) -> np.ndarray:
    """Count words delimited by ASCII whitespace."""
    return np.diff(Words(texts).offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    return pc.utf8_length(texts).to_numpy() - _count_occurrences(texts, b" \t\n\v\f\r")


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count characters that are typical of markup and tables."""
    return _count_occurrences(texts, b"#*$%&|<>")


def n_exclamations(texts: pa.Array) -> np.ndarray:
    """Count exclamation marks."""
    return _count_occurrences(texts, b"!")


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return _count_occurrences(texts, bytes(range(ord("A"), ord("Z") + 1)))


def n_letters(texts: pa.Array) -> np.ndarray:
    """Count letters in any script."""
    points, offsets = code_points(texts.to_pylist())
    return reduce_lists(np.add, is_letter(points), offsets)


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    is_duplicate, _, offsets = _find_repeated_lines(texts)
    return reduce_lists(np.add, is_duplicate, offsets)


def dup_line_chars(texts: pa.Array) -> np.ndarray:
    """Count code points in duplicate lines, excluding ASCII whitespace."""
    is_duplicate, char_counts, offsets = _find_repeated_lines(texts)
    return reduce_lists(np.add, is_duplicate * char_counts, offsets)


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by a repeated trigram, including its first occurrence."""
    words = Words(texts)
    doc_idx, (word_ids, vocabulary) = parent_indices(words.offsets), dictionary_encode(
        words.strings()
    )
    ngram_ids = doc_idx[:-2]
    for step in range(3):
        ngram_ids, _ = dictionary_encode(
            ngram_ids * len(vocabulary) + word_ids[step : step + len(ngram_ids)]
        )
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    starts = np.flatnonzero(
        in_same_doc & (np.bincount(ngram_ids, in_same_doc)[ngram_ids] > 1)
    )
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return reduce_lists(np.add, is_covered, words.offsets)


Measure = Callable[[pa.Array], np.ndarray]


class Measured:
    """A batch of texts whose measures are computed lazily and cached."""

    def __init__(
        self, texts: pa.Array, cache: dict[Measure, np.ndarray] | None = None
    ) -> None:
        self.texts, self._known = texts, cache or {}

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self.texts)
        return self._known[measure]

    def only(self, mask: np.ndarray) -> "Measured":
        """Return the texts selected by ``mask``, along with their cached measures."""
        cache = {measure: values[mask] for measure, values in self._known.items()}
        return Measured(self.texts.filter(mask), cache)


def _count_occurrences(texts: pa.Array, ascii_characters: bytes) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    flags = data.tobytes().translate(
        bytes(byte in ascii_characters for byte in range(256))
    )
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), offsets))


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    line_ids, distinct_lines = dictionary_encode(lines)
    char_counts = word_chars(lines)
    is_duplicate = char_counts > 0
    is_duplicate[
        np.unique(
            parent_indices(offsets) * len(distinct_lines) + line_ids, return_index=True
        )[1]
    ] = False
    return is_duplicate, char_counts, offsets
