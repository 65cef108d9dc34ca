"""Near-duplicate passage search against every distinct earlier window that shares a MinHash.

Each window row carries its shingles. Windows with the same MinHash are split into blocks of query
(``asking``) and reference (``offered``) windows. Each pair of blocks is a tile, a unit of work of
bounded size, and window pairs are never shuffled. Because windows overlap, they are larger in total
than the source texts, so large inputs are searched in several passes, each over a subset of the
hash functions. Only one pass's reference windows are stored on disk at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    min_by,
    struct,
)

from tierlake.llm import arrays
from tierlake.llm import compact_windows as windows
from tierlake.llm.corpus import stored
from tierlake.llm.sieve import split_by_bloom_filter
from tierlake.operators.joins import join_dimension
from tierlake.operators.skew import explode_salts, assign_salt
from tierlake.plans.lineage import keeping_only_result
from tierlake.session import shuffle_partitions

# ``lead`` counts the shingles before the centre; ``starts`` flags shingles that start a passage.
_WINDOW_SCHEMA = "key bigint, lead bigint, content binary, starts binary, doc_id bigint, centre bigint"
_TILE_KEYS = ("key", "asking_block", "offered_block")
_CHUNK_SHINGLES = 1 << 15
_CHUNK_WINDOWS = 1 << 11
_CHUNK_PAIRS = 1 << 13
_SKETCH_BITS = 512
_ROUNDING_TOLERANCE = 1e-9

ASKING_WINDOWS_PER_PASS = 200_000


@dataclass(frozen=True)
class NearDuplicatePassageSearch:
    """Finds ``width``-shingle passages with Jaccard similarity >= ``threshold`` to an earlier one."""

    passage_words: int
    width: int
    threshold: float
    hashes: int
    block_windows: int

    def repeats(self, candidates: DataFrame, known_duplicates: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``start`` and ``stop`` of near-duplicate word spans.

        In ``candidates``, the ``suspects`` column lists a document's candidate spans in order.
        Their ``shingles`` are packed into one binary value, as are the flags for whether the
        passage starting at each shingle is ``unexplained``. ``known_duplicates`` has the ``doc_id``
        and ``start`` of passages already identified as duplicates.
        """
        queries = self._asking_windows(candidates, known_duplicates)
        # With one pass per hash function, each shingle appears only about twice per pass.
        num_passes = min(queries.count() // ASKING_WINDOWS_PER_PASS + 1, self.hashes)
        results = [
            self._pass(candidates, queries, pass_idx, num_passes)
            for pass_idx in range(num_passes)
        ]
        return reduce(DataFrame.union, results)

    @keeping_only_result
    def _asking_windows(
        self, candidates: DataFrame, known_duplicates: DataFrame
    ) -> DataFrame:
        """Build query windows for unresolved passages, each tagged with its hash ``function``.

        Finding each shingle's first occurrence avoids pairwise comparisons between texts that only
        share a common line.
        """
        first_occurrences = (
            candidates.mapInArrow(
                _deduplicate_shingles, "doc_id bigint, key bigint, place bigint"
            )
            .groupBy("key")
            .agg(
                F.min("doc_id").alias("doc_id"),
                min_by("place", "doc_id").alias("place"),
            )
            .drop("key")
        )
        positions_by_doc = (
            first_occurrences.unionByName(known_duplicates, allowMissingColumns=True)
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(
                collect_list("place").alias("new"),
                collect_list("start").alias("settled"),
            )
        )
        enriched = candidates.join(positions_by_doc.hint("merge"), "doc_id", "left")
        return enriched.mapInArrow(self._asking, f"{_WINDOW_SCHEMA}, function bigint")

    @keeping_only_result
    def _pass(
        self, candidates: DataFrame, queries: DataFrame, pass_idx: int, num_passes: int
    ) -> DataFrame:
        """Find near-duplicate spans using the hash functions assigned to one pass."""
        queries = queries.filter(col("function") % num_passes == pass_idx).drop(
            "function"
        )
        all_windows = candidates.mapInArrow(
            partial(self._offered, pass_idx, num_passes), _WINDOW_SCHEMA
        )
        filtered_windows, _ = split_by_bloom_filter(all_windows, queries, "key")
        references = stored(
            filtered_windows.groupBy("key", "lead", "content", "starts")
            .agg(F.min(struct("doc_id", "centre")).alias("first"))
            .select("key", "lead", "content", "starts", "first.*")
        )
        is_query = col("asks")
        combined = queries.withColumn("asks", lit(True))
        combined = combined.union(references.withColumn("asks", lit(False)))
        block_counts = stored(
            combined.groupBy("key")
            .agg(
                ceil(count_if(is_query) / self.block_windows).alias("asking"),
                ceil(count_if(~is_query) / self.block_windows).alias("offered"),
            )
            .filter("asking > 0 AND offered > 0")
        )
        assigned_salt = assign_salt(
            expr("if(asks, asking, offered)"), "doc_id", "centre"
        )
        exploded_salt = explode_salts(expr("if(asks, offered, asking)"))
        return (
            join_dimension(combined, block_counts, ["key"], "inner")
            .select(
                *combined.columns,
                assigned_salt.alias("own"),
                exploded_salt.alias("other"),
            )
            .withColumn("asking_block", expr("if(asks, own, other)"))
            .withColumn("offered_block", expr("if(asks, other, own)"))
            .repartition(shuffle_partitions(candidates.sparkSession), *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
            .mapInArrow(self._search, "doc_id bigint, start bigint, stop bigint")
        )

    def _asking(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield query windows for the passages that may still be near-duplicates.

        A passage is ruled out if it starts or ends with a first-seen shingle, or has too many.
        """
        for (
            batch,
            doc_idx,
            shingles,
            positions,
            is_unexplained,
        ) in _flatten_candidate_shingles(batches):
            is_new, is_duplicate = (
                _is_position_listed(batch[name], doc_idx, positions)
                for name in ("new", "settled")
            )
            sizes = windows.sliding_distinct_counts(
                arrays.dictionary_encode(shingles)[0], self.width
            )
            max_overlap = sizes - windows.sliding_sums(is_new, self.width).astype(
                np.int64
            )
            is_start = is_unexplained & ~is_duplicate & ~is_new
            is_start[: len(sizes)] &= ~is_new[self.width - 1 :]
            is_start[: len(sizes)] &= (
                max_overlap >= self.threshold * sizes - _ROUNDING_TOLERANCE
            )
            if is_start.any():
                for hash_idx in range(self.hashes):
                    queries = self._windows(
                        batch,
                        doc_idx,
                        shingles,
                        positions,
                        is_start,
                        hash_idx,
                        self.hashes,
                    )
                    yield queries.append_column(
                        "function", pa.repeat(hash_idx, len(queries))
                    )

    def _offered(
        self, pass_idx: int, num_passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, doc_idx, shingles, positions, _ in _flatten_candidate_shingles(
            batches
        ):
            yield self._windows(
                batch,
                doc_idx,
                shingles,
                positions,
                np.ones(len(shingles), bool),
                pass_idx,
                num_passes,
            )

    def _windows(
        self,
        batch: pa.RecordBatch,
        doc_idx: np.ndarray,
        shingles: np.ndarray,
        positions: np.ndarray,
        is_start: np.ndarray,
        hash_offset: int,
        hash_stride: int,
    ) -> pa.RecordBatch:
        """Build the windows with a passage flagged in ``is_start``, for a slice of hash functions."""
        span_offsets = arrays.runs(doc_idx, positions - np.arange(len(positions)))
        hash_slice = slice(hash_offset, None, hash_stride)
        window_columns = windows.compact_windows(
            shingles, span_offsets, self.width, self.hashes, hash_slice
        )
        cumulative_starts = arrays.lengths_to_offsets(is_start)
        has_passage = (
            cumulative_starts[window_columns[3] + 1]
            > cumulative_starts[window_columns[2]]
        )
        key, centre, first, last = (column[has_passage] for column in window_columns)
        lengths = last - first + self.width
        shingle_idx = arrays.concat_ranges(first, lengths)
        offsets = arrays.lengths_to_offsets(lengths)
        start_flags = is_start[shingle_idx] & (shingle_idx <= np.repeat(last, lengths))
        return pa.record_batch(
            {
                "key": key.view(np.int64),
                "lead": centre - first,
                "content": arrays.to_binary(shingles[shingle_idx], offsets),
                "starts": arrays.to_binary(start_flags.view(np.uint8), offsets),
                "doc_id": batch["doc_id"].take(doc_idx[centre]),
                "centre": positions[centre],
            }
        )

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, *_TILE_KEYS):
            tile_offsets = arrays.runs(*(batch[key].to_numpy() for key in _TILE_KEYS))
            tile_sizes = np.diff(tile_offsets)
            duplicate_masks = [
                self._search_tiles(
                    batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]],
                    tile_sizes[chunk],
                )
                for chunk in arrays.slices_by_size(tile_sizes, _CHUNK_WINDOWS)
            ]
            row, column = np.nonzero(np.concatenate(duplicate_masks))
            start = batch["centre"].to_numpy()[row] - (self.width - 1) + column
            row, start, stop = windows.find_covered_intervals(
                row, start, start + self.passage_words
            )
            doc_ids = batch["doc_id"].take(row)
            yield pa.record_batch({"doc_id": doc_ids, "start": start, "stop": stop})

    def _search_tiles(
        self, batch: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> np.ndarray:
        """Flag the near-duplicates among the ``width`` passages around each window's centre.

        ``tile_sizes`` gives the number of windows in each tile.
        """
        tile_offsets = arrays.lengths_to_offsets(tile_sizes)
        tile_idx = arrays.parent_indices(tile_offsets)
        grid, sizes = self._aligned(batch, tile_offsets)
        vocab_sizes = (
            np.maximum.reduceat(grid.max(axis=1), tile_offsets[:-1])[tile_idx] + 1
        )
        doc_ids = batch["doc_id"].to_numpy()
        centre = batch["centre"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        all_query_rows = np.flatnonzero(is_query)
        is_duplicate = np.zeros(sizes.shape, bool)
        sketches, collisions = _build_bit_sketches(grid)
        # To reach the threshold, the overlap must be at least this fraction of the summed sizes.
        overlap_ratio = self.threshold / (1 + self.threshold)
        min_overlap = overlap_ratio * sizes.min(
            axis=1, where=sizes > 0, initial=self.width
        )
        for chunk in arrays.slices_by_size(
            tile_sizes[tile_idx[all_query_rows]], _CHUNK_PAIRS
        ):
            query_rows = all_query_rows[chunk]
            left = np.repeat(query_rows, tile_sizes[tile_idx[query_rows]])
            right = arrays.concat_ranges(
                tile_offsets[tile_idx[query_rows]], tile_sizes[tile_idx[query_rows]]
            )
            earlier_in_doc = (doc_ids[right] == doc_ids[left]) & (
                centre[right] + self.passage_words <= centre[left]
            )
            is_earlier_ref = ~is_query[right] & (
                (doc_ids[right] < doc_ids[left]) | earlier_in_doc
            )
            left = left[is_earlier_ref]
            right = right[is_earlier_ref]
            shared_bits = np.bitwise_count(
                sketches.take(left, axis=1) & sketches.take(right, axis=1)
            )
            max_overlap = np.minimum(
                collisions[left], collisions[right]
            ) + shared_bits.sum(0, dtype=np.int16)
            may_match = (
                max_overlap
                >= min_overlap[left] + min_overlap[right] - _ROUNDING_TOLERANCE
            )
            if may_match.any():
                query_rows, query_idx = np.unique(left[may_match], return_inverse=True)
                queries = grid[query_rows]
                refs = grid[right[may_match]]
                ref_sizes = sizes[right[may_match]]
                pairs = self._possible(
                    queries,
                    sizes[query_rows],
                    vocab_sizes[query_rows],
                    query_idx,
                    refs,
                    ref_sizes,
                )
                is_duplicate[query_rows] = self._confirmed(
                    queries, query_idx, refs, *pairs
                )
        return is_duplicate

    def _aligned(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle ids aligned on the window centres, and each passage's distinct count.

        Ids start at 1 in each tile. Both arrays are 0 where a window has no shingle or passage.
        """
        shingles, offsets = arrays.from_binary(batch["content"], np.uint64)
        starts = np.flatnonzero(arrays.from_binary(batch["starts"], bool)[0])
        grid = np.zeros((len(batch), 2 * self.width - 1), np.int32)
        sizes = np.zeros(grid.shape, np.int16)
        shingles_per_tile = np.diff(offsets[tile_offsets])
        centres = np.arange(self.width - 1, grid.size, grid.shape[1])
        cell_idx = arrays.concat_ranges(
            centres - batch["lead"].to_numpy(), np.diff(offsets)
        )
        ids, _ = arrays.dictionary_encode(
            shingles + np.repeat(arrays.mix64(tile_offsets[:-1]), shingles_per_tile)
        )
        grid.ravel()[cell_idx] = ids - np.repeat(
            ids[offsets[tile_offsets[:-1]]] - 1, shingles_per_tile
        )
        sizes.ravel()[cell_idx[starts]] = windows.sliding_distinct_counts(
            ids, self.width
        )[starts]
        return grid, sizes[:, : self.width]

    def _possible(
        self,
        queries: np.ndarray,
        query_sizes: np.ndarray,
        vocab_sizes: np.ndarray,
        query_idx: np.ndarray,
        refs: np.ndarray,
        ref_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair indices and passage starts that could reach the similarity threshold.

        ``query_idx`` pairs each reference window with a query window. The shingles shared with the
        whole query window give an upper bound on each passage's overlap. ``vocab_sizes`` is the
        number of shingle ids in each query's tile.
        """
        lookup_offsets = arrays.lengths_to_offsets(vocab_sizes)
        slot_lookup = np.zeros(lookup_offsets[-1], np.int16)
        entries = lookup_offsets[:-1, None] + queries
        slot_lookup[entries] = np.arange(1, 2 * self.width) * (queries > 0)
        query_slots = slot_lookup.take(entries)
        shared_slots = slot_lookup.take(lookup_offsets[query_idx, None] + refs)
        in_ref = np.zeros((len(refs), 2 * self.width), bool)
        in_ref.ravel()[
            np.arange(0, in_ref.size, 2 * self.width)[:, None] + shared_slots
        ] = True
        prefix_sums = np.zeros(in_ref.shape, np.int16)
        np.cumsum(shared_slots > 0, axis=1, dtype=np.int16, out=prefix_sums[:, 1:])

        pair, start = np.nonzero((query_sizes > 0)[query_idx] & (ref_sizes > 0))
        query_rows = query_idx[pair]
        max_overlap = prefix_sums[pair, start + self.width] - prefix_sums[pair, start]
        min_union = (
            query_sizes[query_rows, start] + ref_sizes[pair, start] - max_overlap
        )
        may_match = max_overlap >= self.threshold * min_union - _ROUNDING_TOLERANCE
        may_match &= in_ref[pair, query_slots[query_rows, start]]
        may_match &= in_ref[pair, query_slots[query_rows, start + self.width - 1]]
        return pair[may_match], start[may_match]

    def _confirmed(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        refs: np.ndarray,
        pair: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Flag the near-duplicate passages in each query window by exact Jaccard similarity.

        In each round, every query window checks its pair with the most candidate passages, until
        all its passages are matched or no pairs remain.
        """
        is_duplicate = np.zeros((len(queries), self.width), bool)
        while len(pair):
            remaining_pairs, passage_counts = np.unique(pair, return_counts=True)
            remaining_pairs = remaining_pairs[
                np.lexsort((-passage_counts, query_idx[remaining_pairs]))
            ]
            best_pairs = remaining_pairs[arrays.runs(query_idx[remaining_pairs])[:-1]]
            sequences = queries[query_idx[best_pairs]].ravel(), refs[best_pairs].ravel()
            is_similar = (
                windows.sliding_jaccard(*sequences, self.width) >= self.threshold
            )
            row = np.searchsorted(query_idx[best_pairs], query_idx[pair])
            is_checked = pair == best_pairs[row]
            is_match = is_checked & is_similar[row * queries.shape[1] + start]
            is_duplicate[query_idx[pair[is_match]], start[is_match]] = True
            is_pending = ~is_checked & ~is_duplicate[query_idx[pair], start]
            pair, start = pair[is_pending], start[is_pending]
        return is_duplicate


def _build_bit_sketches(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap of each window's shingles, one per column, and its collision count.

    The overlap of two windows is at most their shared bits plus the smaller collision count.
    """
    bits = np.zeros((len(grid), _SKETCH_BITS), bool)
    lengths = np.count_nonzero(grid, axis=1)
    row_offsets = np.repeat(np.arange(0, bits.size, _SKETCH_BITS), lengths)
    bits.ravel()[row_offsets + grid[grid > 0] % _SKETCH_BITS] = True
    sketches = np.packbits(bits, axis=1).view(np.uint64).T.copy()
    return sketches, lengths - np.bitwise_count(sketches).sum(axis=0, dtype=np.int16)


def _flatten_candidate_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield document chunks with each candidate shingle's row index, hash, position and flag."""
    for batch in batches:
        sizes = pc.binary_length(batch["unexplained"]).to_numpy()
        for chunk in arrays.slices_by_size(sizes, _CHUNK_SHINGLES):
            rows = batch[chunk]
            start, stop = (
                field.to_numpy() for field in rows["suspects"].flatten().flatten()
            )
            shingles, offsets = arrays.from_binary(rows["shingles"], np.uint64)
            flags, _ = arrays.from_binary(rows["unexplained"], bool)
            yield rows, arrays.parent_indices(offsets), shingles, arrays.concat_ranges(
                start, stop - start
            ), flags


def _deduplicate_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate candidate shingles within each document, keeping the first position."""
    for batch, doc_idx, shingles, positions, _ in _flatten_candidate_shingles(batches):
        first_idx = np.flatnonzero(~arrays.duplicate_mask(doc_idx, shingles))
        doc_ids = batch["doc_id"].take(doc_idx[first_idx])
        key = shingles[first_idx].view(np.int64)
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": key, "place": positions[first_idx]}
        )


def _is_position_listed(
    doc_lists: pa.Array, doc_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag the positions that appear in their document's list. A null list counts as empty.

    ``doc_idx`` and ``positions`` must be sorted by document, then position.
    """
    list_idx = arrays.parent_indices(
        arrays.lengths_to_offsets(doc_lists.value_lengths().fill_null(0).to_numpy())
    )
    keys = doc_idx << 32 | positions
    listed_keys = np.sort(list_idx << 32 | doc_lists.flatten().to_numpy())
    indices = np.searchsorted(keys, listed_keys)
    is_listed = np.zeros(len(keys), bool)
    is_listed[indices[keys.take(indices, mode="clip") == listed_keys]] = True
    return is_listed
