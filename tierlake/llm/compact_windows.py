"""Compact windows (Peng, Wang and Deng, 2023) and the interval operations used to join them.

In the Cartesian tree of a text's token hashes, each node is the minimum of the range spanned by
its subtree. Every passage within that range that contains the node has the node's hash as its
min-hash, so a single window represents all of them. A text of ``n`` tokens has only about
``2 n / width`` windows that are wide enough for a passage.
"""

import numpy as np

from tierlake.llm.arrays import mix64, odd_multipliers, concat_ranges, runs

# Break ties between equal hashes by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = (1 << 32) - 1


def compact_windows(
    tokens: np.ndarray,
    offsets: np.ndarray,
    width: int,
    hashes: int,
    subset: slice = slice(None),
) -> tuple[np.ndarray, ...]:
    """Compute the windows of each text and hash function as ``(min_hash, centre, first, last)``.

    Passages of ``width`` tokens that start in ``[first, last]`` have their minimum at ``centre``.
    For a given hash function, each passage belongs to exactly one window. ``hashes`` is the number
    of hash functions, and ``subset`` selects which of them to apply.
    """
    positions = concat_ranges(0, np.diff(offsets))
    tiebreakers = (positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)).astype(
        np.uint64
    )
    multipliers = odd_multipliers(hashes)[subset]
    stride = len(tokens) + 1
    keys = np.zeros((len(multipliers), stride), np.uint64)
    for row, multiplier in zip(keys[:, :-1], multipliers):
        np.multiply(tokens, multiplier, out=row)
        row &= ~np.uint64(_LOW_32_BITS_MASK)
        row |= tiebreakers
    roots = offsets + np.arange(len(multipliers))[:, None] * stride
    # Each subtree is represented by its start, its stop and the offset of its text.
    spans = np.stack([roots[:, :-1], roots[:, 1:], roots[:, :-1]]).reshape(3, -1)
    nodes = [(positions[:0],) * 3]
    # Build all trees breadth-first, pruning subtrees that are narrower than a passage.
    while (spans := spans.compress(spans[1] - spans[0] >= width, axis=1)).size:
        start, stop, text_offset = spans
        min_keys = np.minimum.reduceat(
            keys.ravel()[: stop[-1] + 1], spans[:2].T.ravel()
        )[::2]
        centre = text_offset + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        nodes.append((start, centre, stop))
        spans = spans.repeat(2, axis=1)
        spans[1, ::2], spans[0, 1::2] = centre, centre + 1
    start, centre, stop = map(np.concatenate, zip(*nodes))
    first, last = np.maximum(start, centre - width + 1), np.minimum(
        centre, stop - width
    )
    hash_index = centre // stride
    centre, first, last = (
        column - hash_index * stride for column in (centre, first, last)
    )
    return mix64(tokens[centre] + multipliers[hash_index]), centre, first, last


def find_covered_intervals(
    group: np.ndarray, start: np.ndarray, stop: np.ndarray, times: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return maximal ``(group, start, stop)`` ranges covered by at least ``times`` intervals."""
    events = np.concatenate([(group << 32 | start) << 1 | 1, (group << 32 | stop) << 1])
    events.sort()
    run_ends = runs(events >> 1)[1:] - 1
    is_covered = np.cumsum(2 * (events & 1) - 1)[run_ends] >= times
    bounds = events[run_ends[np.diff(is_covered, prepend=False)]] >> 1
    return (
        bounds[::2] >> 32,
        bounds[::2] & _LOW_32_BITS_MASK,
        bounds[1::2] & _LOW_32_BITS_MASK,
    )


def overlap_mask(
    group: np.ndarray, start: np.ndarray, stop: np.ndarray, times: int
) -> np.ndarray:
    """Flag intervals containing a point covered by at least ``times`` intervals of their group."""
    range_group, range_start, range_stop = find_covered_intervals(
        group, start, stop, times
    )
    started = np.searchsorted(range_group << 32 | range_start, group << 32 | stop)
    return started > np.searchsorted(
        range_group << 32 | range_stop, group << 32 | start, side="right"
    )


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of aligned ``width``-token windows of two sequences."""
    positions = np.arange(len(left))
    union_size = _sliding_distinct(
        np.column_stack([left, right]).ravel(), np.repeat(positions, 2), width
    )
    size_sum = _sliding_distinct(left, positions, width) + _sliding_distinct(
        right, positions, width
    )
    return (size_sum - union_size) / union_size


def sliding_distinct_counts(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in each sliding window of ``width`` tokens."""
    return _sliding_distinct(tokens, np.arange(len(tokens)), width)


def sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum each sliding window of ``width`` values, modulo ``2**64``."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:], dtype=np.uint64)
    return prefix_sums[width:] - prefix_sums[:-width]


def _sliding_distinct(
    tokens: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Count distinct tokens per window, skipping those whose previous occurrence is also in it."""
    size = positions[-1] + 2
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    positions = positions[order]
    starts = np.maximum(positions - width + 1, 0)
    starts[1:] = np.maximum(
        starts[1:], (positions[:-1] + 1) * (tokens[1:] == tokens[:-1])
    )
    deltas = np.bincount(starts, minlength=size) - np.bincount(
        positions + 1, minlength=size
    )
    return np.cumsum(deltas[: size - width])
