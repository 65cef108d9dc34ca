"""Pack tokenized documents into training sequences with little padding.

Documents are split into chunks that fit in a sequence. Bin packing runs on the histogram of chunk
lengths, whose size depends only on the capacity, and Spark then assigns the chunks to their slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tierlake.llm.arrays import (
    to_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tierlake.llm.corpus import stored, select_texts
from tierlake.llm.tokenizing import DocumentEncoder, Vocabulary
from tierlake.operators.sequences import with_window_columns
from tierlake.sources.tables import create_small_dataframe

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_SLOT_SCHEMA = (
    "length bigint, _first_rank bigint, _slots bigint, _per_sequence bigint, "
    "_first_sequence bigint, _first_offset bigint"
)


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Each chunk has a ``doc_id``, its ``start`` in the document, its ``length``, its ``ids`` as
    little-endian 32-bit integers, and the document length ``doc_tokens``. Null or empty text yields
    one chunk containing only the end id. Duplicate rows and null ids get no special handling.
    """
    encode = DocumentEncoder(docs.sparkSession, vocabulary, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encode(batches):
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = parent_indices(lengths_to_offsets(n_chunks))
            start = concat_ranges(0, n_chunks) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "ids": to_binary(ids, lengths_to_offsets(length)),
                    "doc_tokens": doc_tokens[doc_idx],
                }
            )

    return select_texts(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using minimum bin slack packing.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    assigned slots in ``doc_id`` and ``start`` order; tied chunks each get their own slot.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    if not pieces.filter(~col("length").between(1, capacity)).isEmpty():
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_small_dataframe(
        pieces.sparkSession, _allocate_slots(histogram, capacity), _SLOT_SCHEMA
    )
    ranked = with_window_columns(
        pieces, ["length"], ["doc_id", "start"], running={"_rank": lit(1)}
    )
    slot = col("_slot")
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("_slot", col("_rank") - 1 - col("_first_rank"))
        .filter((slot >= 0) & (slot < col("_slots")))
        .select(
            *pieces.columns,
            expr("_first_sequence + _slot div _per_sequence").alias("sequence_id"),
            expr("_first_offset + _slot % _per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(
    placed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Build one row per ``sequence_id`` with ``length``, chunk ``boundaries`` and padded ``ids``.

    A sequence is padded to the capacity, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = placed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def plan_minimum_slack_packing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) and the number of sequences that use it.

    A pattern starts with the longest remaining chunk, which would be hardest to place later, and is
    filled as tightly as the other chunks allow (Gupta and Ho, 1999). It is reused until too few
    chunks of one of its lengths remain, so the number of patterns does not grow with the corpus.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = find_tightest_packing(remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def find_tightest_packing(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts by length that best fill ``capacity``, preferring earlier lengths.

    Solves bounded subset sum with a bitset: bit ``s`` of ``sums`` is set if a subset sums to ``s``.
    Chunks of each length are added in groups of 1, 2, 4 and so on, so any count can be formed.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if sums >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((sums, length, group_size))
            sums |= (sums << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
    selected, total = Counter(), sums.bit_length() - 1
    for prev_sums, length, group_size in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per pattern and length, mapping chunk ranks to their slots."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in plan_minimum_slack_packing(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], count * n_sequences, count, first_sequence, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
