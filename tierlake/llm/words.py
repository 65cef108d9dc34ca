"""Vectorized tokenization, word shingling and letter detection for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    to_binary,
    mix64,
    lengths_to_offsets,
    reduce_lists,
    concat_ranges,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset."""
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def is_letter(codepoints: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters in any script."""
    characters = np.arange(int(codepoints.max(initial=0)) + 1, dtype="<u4").view("<U1")
    return np.char.isalpha(characters).take(codepoints)


class Words:
    """Words split on ASCII whitespace, as byte ranges from ``starts`` up to ``ends`` in ``data``.

    ``offsets`` groups the words by text, and ``text_offsets`` groups the bytes by text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = utf8_bytes(texts)
        self._inside = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        lengths = self.ends - self.starts
        return to_binary(self.data[self._inside], lengths_to_offsets(lengths)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        positions = np.repeat(self.starts, chunk_counts) + chunk_offsets
        remaining_bytes = np.repeat(self.ends, chunk_counts) - positions
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        chunks = (uint64_view[positions] << excess_bits) >> excess_bits
        chunk_hashes = mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)
        return reduce_lists(
            np.add, chunk_hashes, lengths_to_offsets(chunk_counts), np.uint64(0)
        )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercase word shingle, and each text's offset.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = padded[:-shingle_size].copy()
    for step in range(1, shingle_size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[step : step - shingle_size]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
