"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes and random access.

The top four bits of each 64-bit word are a selector giving the number of equal-width values in the
other 60 bits. Words never span blocks of ``BLOCK_SIZE`` values, so blocks decode independently.
"""

from dataclasses import dataclass

import numpy as np

from tierlake.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 1024
# Values per word for each selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class Packed:
    """Unsigned 32-bit values packed into ``words``, with the offset of each block's first word."""

    words: np.ndarray
    block_offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Packed":
        """Pack values greedily, fitting as many as possible into each word."""
        selectors = _find_densest_selectors(values)
        block_starts = np.arange(0, len(values), BLOCK_SIZE)
        is_word_start = np.zeros(len(values), bool)
        # Vectorize across blocks, advancing each cursor by one word per iteration.
        cursors = block_starts
        while len(cursors):
            is_word_start[cursors] = True
            cursors = cursors + COUNTS[selectors[cursors]]
            cursors = cursors[(cursors % BLOCK_SIZE > 0) & (cursors < len(values))]
        word_starts = np.flatnonzero(is_word_start)
        selectors = selectors[word_starts]
        words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
        for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
            word_idx = np.flatnonzero(selectors == selector)
            positions = word_starts[word_idx]
            payload = words[word_idx]
            for slot in range(COUNTS[selector]):
                shift = np.uint64(slot * WIDTHS[selector])
                payload |= values[slot:].take(positions).astype(np.uint64) << shift
            words[word_idx] = payload
        return cls(
            words, np.append(np.searchsorted(word_starts, block_starts), len(words))
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
        start_block = start // BLOCK_SIZE
        stop_block = -(-stop // BLOCK_SIZE)
        words = self.words[
            self.block_offsets[start_block] : self.block_offsets[stop_block]
        ]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        word_starts = lengths_to_offsets(COUNTS.take(selectors))
        values = np.zeros(word_starts[-1], "<u4")
        for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
            word_idx = np.flatnonzero(selectors == selector)
            width = int(WIDTHS[selector])
            positions = word_starts[word_idx]
            payload = words[word_idx]
            for slot in range(COUNTS[selector]):
                values[slot:][positions] = (
                    payload & np.uint64((1 << width) - 1)
                ).astype("<u4")
                payload >>= np.uint64(width)
        return values[
            start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
        ]


@dataclass(frozen=True)
class CodedIds:
    """Token ids encoded as two streams, so a rare large id does not widen every value in a word.

    ``codes`` holds each id plus 1, or the escape code 0 for a large id. Large ids are stored in
    order in ``escaped``, and ``escape_offsets`` gives the number of escapes before each block.
    """

    codes: Packed
    escaped: Packed
    escape_offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "CodedIds":
        """Encode unsigned 32-bit ids."""
        escape_idx = np.flatnonzero(ids >= _choose_escape_threshold(ids))
        codes = ids + np.uint32(1)
        codes[escape_idx] = 0
        escape_offsets = np.searchsorted(
            escape_idx, np.arange(0, len(ids) + BLOCK_SIZE, BLOCK_SIZE)
        )
        return cls(Packed.of(codes), Packed.of(ids[escape_idx]), escape_offsets)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
        codes = self.codes.values(start - start % BLOCK_SIZE, stop)
        escape_idx = np.flatnonzero(codes == 0)
        offset = int(self.escape_offsets[start // BLOCK_SIZE])
        ids = codes - np.uint32(1)
        ids[escape_idx] = self.escaped.values(offset, offset + len(escape_idx))
        return ids[start % BLOCK_SIZE :]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    remaining = np.resize(np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(values))
    window_max, window_size = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        fits = (window_max < 1 << width) & (remaining[: len(window_max)] >= count)
        window_size = count
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _choose_escape_threshold(ids: np.ndarray) -> int:
    """Return the smallest id to escape, minimizing the estimated total size of both streams."""
    escaped_per_word = COUNTS[
        np.searchsorted(WIDTHS, int(ids.max(initial=1)).bit_length())
    ]
    word_counts = {}
    for count, width in zip(COUNTS[2:].tolist(), WIDTHS[2:].tolist()):
        threshold = (1 << min(width, 32)) - 1
        word_counts[threshold] = (
            len(ids) / count + np.count_nonzero(ids >= threshold) / escaped_per_word
        )
    return min(word_counts, key=word_counts.get)
