"""Vectorized operations on ragged arrays within a task.

Lists are stored contiguously in one flat array. ``n`` lists have ``n + 1`` offsets, and list ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Compute a collision-free 64-bit hash of each integer using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a pseudorandom permutation of hashes."""
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists get ``fill_value``, which sets the dtype."""
    result = np.full(len(offsets) - 1, fill_value)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def runs(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def duplicate_mask(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the 64-bit hashes that already occurred earlier in the same group."""
    # Codes are assigned in order of first occurrence, so only a new value raises the running max.
    codes, _ = dictionary_encode(hashes + mix64(group_ids))
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into a single Arrow binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_binary` into values and offsets."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(packed).to_numpy()) // values.itemsize,
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``target_size``. Oversized rows are not split."""
    bounds = runs(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys so that no group spans multiple batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(runs(*(batch[key].to_numpy() for key in keys))[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending
