"""Remove passages that are exact or near duplicates of an earlier passage in the corpus.

1. Join each compact window to the first window in the corpus with the same MinHash. A passage
   with a million copies therefore produces a million rows rather than one row per pair.
2. Within each document, interval-join the windows that point to the same position in the same
   source. Passages on which enough hash functions agree become candidates.
3. Fetch the candidates' sources in small pages and compute the exact similarity.
4. A MinHash may first occur in an unrelated passage, masking the true source. Passages whose
   MinHashes all recur but that matched no source are therefore also compared in full, unless
   enough of those MinHashes cannot be masking a source.
5. A passage may also duplicate a later variant of its first source. Compare those still unmatched
   with all other distinct earlier windows that share their MinHashes, in bounded tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    min_by,
    size,
    struct,
    when,
)

from tierlake.llm import arrays
from tierlake.llm import compact_windows as windows
from tierlake.llm.corpus import deduplicate_by_id, stored, select_texts, sanitized_text
from tierlake.llm.salting import HashSalting
from tierlake.llm.sieve import join_by_id, split_by_bloom_filter
from tierlake.llm.variants import NearDuplicatePassageSearch
from tierlake.llm.words import Words, hash_shingles
from tierlake.operators.joins import join_dimension
from tierlake.plans.lineage import keeping_only_result

_PAGE_SIZE = 32
_CHUNK_SHINGLES = 1 << 14
# A window's ``place`` packs its centre and the distances back to its first and last passage starts.
_REACH_BITS = 12
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_CANDIDATES_TYPE = (
    "array<struct<start: bigint, stop: bigint, source_id: bigint, shift: bigint>>"
)
_CANDIDATES_SCHEMA = (
    f"doc_id bigint, candidates {_CANDIDATES_TYPE}, "
    f"recurring {_SPANS_TYPE}, unhidden {_SPANS_TYPE}, crowded {_SPANS_TYPE}"
)
# ``again`` is true if the key also occurs earlier in the same document.
_OCCURRENCE_SCHEMA = "key bigint, place bigint, again boolean"
_MATCHES_SCHEMA = (
    f"doc_id bigint, spans {_SPANS_TYPE}, open array<struct<{_OCCURRENCE_SCHEMA}>>, "
    f"suspects {_SPANS_TYPE}, shingles binary, unexplained binary"
)


@dataclass(frozen=True)
class SubstringDedup:
    """Finds passages of at least ``passage_words`` words that duplicate an earlier passage.

    A passage is earlier if it has a lower ``doc_id`` or ends before the other starts in the same
    text. Tokens are lowercase shingles of ``shingle_words`` words. A passage duplicates another if
    it starts and ends with shared shingles and their Jaccard similarity is at least ``threshold``.
    It becomes a candidate when ``votes`` of ``hashes`` MinHashes agree, which holds for 99.8% of
    pairs at the default threshold, regardless of the number of variants. Exact duplicates are
    always found. Each comparison tile covers about ``block_windows`` windows per side.

    Texts of any length are searched in full; null, empty and short texts contain no passages. Rows
    with the same id are treated as one document, using the maximum text. Null ids are ignored.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    votes: int = 2
    block_windows: int = 512

    def __post_init__(self) -> None:
        if not 0 < self._width <= 1 << _REACH_BITS:
            raise ValueError(
                f"a passage must have between 1 and {1 << _REACH_BITS} shingles"
            )

    @keeping_only_result
    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return sorted, disjoint ``spans`` (0-based word offsets) per ``doc_id`` with duplicates."""
        matches = self._findings(
            select_texts(deduplicate_by_id(docs)).dropna(subset="doc_id")
        )
        start = col("place")
        n_words = self.passage_words
        exact = stored(
            _find_duplicate_keys(matches.select("doc_id", inline("open")))
            .filter(
                expr("source_id < doc_id") | (col("source_place") + n_words <= start)
            )
            .select("doc_id", start.alias("start"), (start + n_words).alias("stop"))
        )
        variants = self._variants(matches, exact)
        spans = matches.select("doc_id", inline("spans")).union(exact).union(variants)
        grouped = spans.groupBy("doc_id").agg(
            collect_list(struct("start", "stop")).alias("all")
        )
        return grouped.select(
            "doc_id", arrow_udf(_merge_spans, _SPANS_TYPE)("all").alias("spans")
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``n_removed_words``, removed ``spans`` and remaining ``text`` per ``doc_id``."""
        spans = coalesce("spans", array().cast(_SPANS_TYPE))
        n_removed = aggregate(
            spans, expr("0L"), lambda acc, span: acc + span.stop - span.start
        )
        return self._with_repeats(select_texts(docs).dropna(subset="doc_id")).select(
            "doc_id",
            n_removed.alias("n_removed_words"),
            spans.alias("spans"),
            _deduplicated_text().alias("text"),
        )

    def cut(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages, keeping all columns. Drop rows whose text is fully removed."""
        text = col("text")
        return (
            self._with_repeats(docs)
            .select("row", "spans", _deduplicated_text().alias("text"))
            .filter(col("spans").isNull() | (text != ""))
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    @property
    def _width(self) -> int:
        return self.passage_words - self.shingle_words + 1

    def _with_repeats(self, docs: DataFrame) -> DataFrame:
        docs = deduplicate_by_id(docs)
        rows = docs.select("doc_id", "text", struct("*").alias("row"))
        return join_by_id(rows, self.repeats(docs), "left")

    @keeping_only_result
    def _leads(self, texts: DataFrame) -> DataFrame:
        """Find candidates per document. Windows are stored as they are expensive and read twice."""
        occurrences = stored(
            texts.mapInArrow(self._windows, f"doc_id bigint, {_OCCURRENCE_SCHEMA}")
        )
        by_document = (
            _find_duplicate_keys(occurrences)
            .repartition("doc_id")
            .sortWithinPartitions("doc_id")
        )
        return by_document.mapInArrow(self._join_intervals, _CANDIDATES_SCHEMA)

    @keeping_only_result
    def _findings(self, texts: DataFrame) -> DataFrame:
        """Compare each document with the sources in which its windows' MinHashes first occur."""
        candidates = self._leads(texts)
        candidate_texts, _ = split_by_bloom_filter(texts, candidates, "doc_id")
        # Both joins use the same join key, so the texts are shuffled only once.
        joined = candidate_texts.join(candidates.hint("merge"), "doc_id")
        joined = joined.join(self._sources(texts, candidates), "doc_id", "left")
        return joined.mapInArrow(self._verify, _MATCHES_SCHEMA)

    def _windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches):
            tokens, offsets = hash_shingles(batch["text"], self.shingle_words)
            window_columns = windows.compact_windows(
                tokens, offsets, self._width, self.hashes
            )
            # Sort by text position so that the rows compress better in the shuffle.
            order = np.argsort(window_columns[1], kind="stable")
            min_hash, centre, first, last = (column[order] for column in window_columns)
            doc_idx = np.searchsorted(offsets, centre, side="right") - 1
            distances = (centre - first) << _REACH_BITS | (centre - last)
            position = (centre - offsets[doc_idx]) << 2 * _REACH_BITS | distances
            doc_ids = batch["doc_id"].take(doc_idx)
            yield pa.record_batch(
                {"doc_id": doc_ids, **_build_occurrences(doc_idx, min_hash, position)}
            )

    def _join_intervals(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's candidates and the start intervals of three passage categories.

        A passage is ``recurring`` if all its hashes recur, and ``unhidden`` if at least ``votes``
        recur with no earlier third passage to mask the source. For ``crowded``, see ``_crowded``.
        """
        for batch in arrays.rebatch_by_group(batches, "doc_id"):
            bounds = arrays.runs(batch["doc_id"].to_numpy())
            doc_idx = arrays.parent_indices(bounds)
            n_docs = len(bounds) - 1
            _, start, stop = _unpack_positions(batch["place"])
            intervals = np.stack([doc_idx, start, stop])
            is_subsequent = _is_subsequent_window(batch)
            categories = {
                "recurring": windows.find_covered_intervals(*intervals, self.hashes),
                "unhidden": windows.find_covered_intervals(
                    *intervals[:, ~is_subsequent], self.votes
                ),
                "crowded": self._crowded(intervals, is_subsequent),
            }
            candidate_doc_idx, candidates = self._candidates(batch, doc_idx)
            columns = {
                "doc_id": batch["doc_id"].take(bounds[:-1]),
                "candidates": _build_struct_lists(
                    candidate_doc_idx, n_docs, **candidates
                ),
            }
            for category, (parent_idx, start, stop) in categories.items():
                columns[category] = _build_struct_lists(
                    parent_idx, n_docs, start=start, stop=stop
                )
            selected_docs = [
                candidate_doc_idx,
                categories["recurring"][0],
                categories["crowded"][0],
            ]
            yield pa.record_batch(columns).take(
                np.unique(np.concatenate(selected_docs))
            )

    def _crowded(
        self, intervals: np.ndarray, is_subsequent: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start intervals of passages that may be in a pair with undercounted votes.

        Both passages in such a pair have enough recurring hashes, one first seen in a third passage.
        """
        with_enough_votes = windows.find_covered_intervals(*intervals, self.votes)
        subsequent = windows.find_covered_intervals(*intervals[:, is_subsequent])
        return windows.find_covered_intervals(
            *map(np.concatenate, zip(with_enough_votes, subsequent)), times=2
        )

    def _candidates(
        self, batch: pa.RecordBatch, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Return candidate shingle ranges, each with a source and the ``shift`` that aligns them."""
        centre, start, stop = _unpack_positions(batch["place"])
        source_centre, source_start, source_stop = _unpack_positions(
            batch["source_place"]
        )
        source_id = batch["source_id"].to_numpy()
        shift = source_centre - centre
        start = np.maximum(start, source_start - shift)
        stop = np.minimum(stop, source_stop - shift)
        is_later = (source_id < batch["doc_id"].to_numpy()) | (
            shift <= -self.passage_words
        )
        hits = np.stack([doc_idx, source_id, shift, start, stop])[
            :, is_later & (start < stop)
        ]
        doc_idx, source_id, shift, start, stop = hits = hits[:, np.lexsort(hits[2::-1])]

        # An inserted or deleted word shifts the rest of a passage, so pool votes for nearby shifts.
        max_drift = self._width * (1 - self.threshold) / (1 + self.threshold)
        band = np.cumsum(np.diff(shift, prepend=0) > max_drift)
        alignment = arrays.parent_indices(arrays.runs(doc_idx, source_id, band))
        has_enough_votes = windows.overlap_mask(alignment, start, stop, self.votes)
        doc_idx, source_id, shift, start, stop = hits[:, has_enough_votes]

        bounds = arrays.runs(doc_idx, source_id, shift)
        group, start, stop = windows.find_covered_intervals(
            arrays.parent_indices(bounds), start, stop + self._width - 1
        )
        hit_idx = bounds[group]
        return doc_idx[hit_idx], dict(
            start=start, stop=stop, source_id=source_id[hit_idx], shift=shift[hit_idx]
        )

    def _sources(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Fetch the source shingle ``pages`` referenced by the candidates of each ``doc_id``.

        Each source is read once and each page emitted once, however many documents reference it.
        """

        def extract_pages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_size(batches):
                tokens, offsets = hash_shingles(batch["text"], self.shingle_words)
                doc_idx = batch["pages"].value_parent_indices().to_numpy()
                page = batch["pages"].flatten().to_numpy()
                start = offsets[doc_idx] + page * _PAGE_SIZE
                length = np.minimum(offsets[doc_idx + 1] - start, _PAGE_SIZE)
                content = tokens[arrays.concat_ranges(start, length)]
                yield pa.record_batch(
                    {
                        "source_id": batch["doc_id"].take(doc_idx),
                        "page": page,
                        "content": arrays.to_binary(
                            content, arrays.lengths_to_offsets(length)
                        ),
                    }
                )

        page_range = expr(
            f"sequence((start + shift) div {_PAGE_SIZE}, (stop + shift - 1) div {_PAGE_SIZE})"
        )
        page_refs = candidates.select("doc_id", inline("candidates"))
        page_refs = page_refs.select(
            "doc_id", "source_id", explode(page_range).alias("page")
        )
        pages_by_source = (
            page_refs.groupBy("source_id")
            .agg(collect_set("page"))
            .toDF("doc_id", "pages")
        )
        page_schema = "source_id bigint, page bigint, content binary"
        pages = stored(
            join_by_id(texts, stored(pages_by_source)).mapInArrow(
                extract_pages, page_schema
            )
        )
        return (
            join_dimension(page_refs, pages, ["source_id", "page"], "inner")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(collect_list(struct(*pages.columns)).alias("pages"))
        )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's verified spans and a key for each unresolved recurring passage.

        ``suspects`` holds the shingle ranges of ``crowded`` passages that are not exact duplicates.
        """
        for batch in arrays.rebatch_by_size(batches):
            tokens, offsets = hash_shingles(batch["text"], self.shingle_words)
            is_exact, is_duplicate = self._matches(batch, tokens, offsets)
            is_unresolved, is_unhidden, is_crowded = (
                _spans_to_mask(batch[category], offsets) & ~is_exact
                for category in ("recurring", "unhidden", "crowded")
            )
            # Voting aligns an ``unhidden`` passage with all passages that have the same shingle sequence.
            is_unresolved[
                self._in_fixed_order(
                    batch["text"], offsets, is_unresolved & is_unhidden
                )
            ] = False
            dup_doc_idx, dup_start = _locate_flagged_tokens(is_duplicate, offsets)
            doc_idx, start, stop = windows.find_covered_intervals(
                dup_doc_idx, dup_start, dup_start + self.passage_words
            )
            unresolved_doc_idx, position = _locate_flagged_tokens(
                is_unresolved, offsets
            )
            key = windows.sliding_sums(tokens, self._width)[
                offsets[unresolved_doc_idx] + position
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": _build_struct_lists(
                        doc_idx, len(batch), start=start, stop=stop
                    ),
                    "open": _build_struct_lists(
                        unresolved_doc_idx,
                        len(batch),
                        **_build_occurrences(unresolved_doc_idx, key, position),
                    ),
                    **self._suspects(tokens, offsets, is_crowded, is_duplicate),
                }
            )

    def _matches(
        self, batch: pa.RecordBatch, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return two masks of passage starts: exact source matches, and exact or near matches."""
        matches = np.zeros((2, len(tokens)), bool)
        pages = batch["pages"].flatten()
        page_source = pages.field("source_id").to_numpy()
        page = pages.field("page").to_numpy()
        content, bounds = arrays.from_binary(pages.field("content"), np.uint64)
        sources, source_idx = np.unique(page_source, return_inverse=True)
        page_keys, page_idx = np.unique(source_idx << 32 | page, return_index=True)

        candidates = batch["candidates"]
        start, stop, source_id, shift = (
            field.to_numpy() for field in candidates.flatten().flatten()
        )
        target_start = offsets[candidates.value_parent_indices().to_numpy()] + start
        length = stop - start
        first_page, page_offset = np.divmod(start + shift, _PAGE_SIZE)
        first_key_idx = np.searchsorted(
            page_keys, np.searchsorted(sources, source_id) << 32 | first_page
        )
        for chunk in arrays.slices_by_size(length, _CHUNK_SHINGLES):
            target_idx = arrays.concat_ranges(target_start[chunk], length[chunk])
            source_pos = arrays.concat_ranges(
                first_key_idx[chunk] * _PAGE_SIZE + page_offset[chunk], length[chunk]
            )
            source_tokens = content[
                bounds[page_idx[source_pos // _PAGE_SIZE]] + source_pos % _PAGE_SIZE
            ]
            for mask, match_starts in zip(
                matches, self._compare(tokens[target_idx], source_tokens, length[chunk])
            ):
                mask[target_idx[match_starts]] = True
        return matches

    def _compare(
        self, target_tokens: np.ndarray, source_tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage starts of exact source matches, and of exact or near matches.

        Both token arrays are concatenations of aligned segments with the given ``lengths``.
        """
        bounds = arrays.lengths_to_offsets(lengths)
        width = self._width
        segment_idx = arrays.parent_indices(bounds)
        starts = arrays.concat_ranges(bounds[:-1], lengths - width + 1)
        differs = (
            windows.sliding_sums(target_tokens != source_tokens, width)[starts] > 0
        )
        exact_starts = starts[~differs]
        starts = starts[differs]
        if not len(starts):
            return exact_starts, exact_starts
        edited_idx = np.flatnonzero(
            np.bincount(segment_idx[starts], minlength=len(lengths))[segment_idx]
        )
        # Salt the shingles by segment so that each segment gets its own dictionary codes.
        pairs = np.column_stack(
            [target_tokens[edited_idx], source_tokens[edited_idx]]
        ) + arrays.mix64(segment_idx[edited_idx, None])
        codes, dictionary = arrays.dictionary_encode(pairs.ravel())
        target_tokens = codes[::2]
        source_tokens = codes[1::2]
        start_idx = np.searchsorted(edited_idx, starts)
        in_source = np.zeros(len(dictionary), bool)
        in_source[source_tokens] = True
        is_similar = (
            in_source[target_tokens[start_idx]]
            & in_source[target_tokens[start_idx + width - 1]]
        )
        is_similar &= (
            windows.sliding_jaccard(target_tokens, source_tokens, width)[start_idx]
            >= self.threshold
        )
        return exact_starts, np.concatenate([exact_starts, starts[is_similar]])

    def _in_fixed_order(
        self, texts: pa.Array, offsets: np.ndarray, start_mask: np.ndarray
    ) -> np.ndarray:
        """Return the flagged starts of passages whose shingles can be chained in only one order.

        This holds if no overlap (the words that a shingle shares with the next) occurs twice.
        """
        doc_idx, position = _locate_flagged_tokens(start_mask, offsets)
        if self.shingle_words == 1 or not len(doc_idx):
            return position[:0]
        bounds = arrays.runs(doc_idx)
        n_overlaps = self._width + 1
        overlaps, overlap_offsets = hash_shingles(
            texts.take(doc_idx[bounds[:-1]]), self.shingle_words - 1
        )
        parent_idx = arrays.parent_indices(bounds)
        span_parent_idx, start, stop = windows.find_covered_intervals(
            parent_idx, position, position + n_overlaps
        )
        overlap_idx = arrays.concat_ranges(
            overlap_offsets[span_parent_idx] + start, stop - start
        )
        n_distinct = windows.sliding_distinct_counts(
            arrays.dictionary_encode(overlaps[overlap_idx])[0], n_overlaps
        )
        return (offsets[doc_idx] + position)[
            n_distinct[
                np.searchsorted(overlap_idx, overlap_offsets[parent_idx] + position)
            ]
            == n_overlaps
        ]

    def _suspects(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        is_crowded: np.ndarray,
        is_duplicate: np.ndarray,
    ) -> dict[str, pa.Array]:
        doc_idx, start = _locate_flagged_tokens(is_crowded, offsets)
        doc_idx, start, stop = windows.find_covered_intervals(
            doc_idx, start, start + self._width
        )
        token_idx = arrays.concat_ranges(offsets[doc_idx] + start, stop - start)
        bounds = np.searchsorted(token_idx, offsets)
        is_unmatched = is_crowded[token_idx] & ~is_duplicate[token_idx]
        return {
            "suspects": _build_struct_lists(
                doc_idx, len(offsets) - 1, start=start, stop=stop
            ),
            "shingles": arrays.to_binary(tokens[token_idx], bounds),
            "unexplained": arrays.to_binary(is_unmatched.view(np.uint8), bounds),
        }

    def _variants(self, matches: DataFrame, exact: DataFrame) -> DataFrame:
        """Find near-duplicate passages within the ``suspects`` spans."""
        suspects = matches.drop("spans", "open").filter(size("suspects") > 0)
        search = NearDuplicatePassageSearch(
            self.passage_words,
            self._width,
            self.threshold,
            self.hashes,
            self.block_windows,
        )
        return search.repeats(suspects, exact.drop("stop"))


def _find_duplicate_keys(occurrences: DataFrame) -> DataFrame:
    """Return rows with a duplicate ``key``, adding its first ``source_id`` and ``source_place``.

    Hot keys are partially aggregated in each task, and the ``rows`` count is used to salt the join.
    The aggregates are plain numbers because a struct would make Spark sort the rows twice.
    """
    first_occurrences = occurrences.groupBy("key").agg(
        count("*").alias("rows"),
        F.min("doc_id").alias("source_id"),
        min_by("place", when(~col("again"), col("doc_id"))).alias("source_place"),
    )
    duplicate_keys = stored(first_occurrences.filter("rows > 1"))
    return (
        HashSalting(duplicate_keys, "key")
        .join(occurrences.drop("again"), duplicate_keys)
        .drop("key")
    )


def _build_occurrences(
    doc_idx: np.ndarray, key: np.ndarray, position: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the occurrence columns for hashes that are sorted by document and position."""
    return dict(
        key=key.view(np.int64),
        place=position,
        again=arrays.duplicate_mask(doc_idx, key),
    )


def _is_subsequent_window(batch: pa.RecordBatch) -> np.ndarray:
    """Flag all but the first window of each MinHash that occurs at least three times."""
    doc_ids = batch["doc_id"].to_numpy()
    source_ids = batch["source_id"].to_numpy()
    positions = batch["place"].to_numpy()
    source_positions = batch["source_place"].to_numpy()
    return (batch["rows"].to_numpy() > 2) & (
        (doc_ids != source_ids) | (positions != source_positions)
    )


def _unpack_positions(positions: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack each window's centre and the interval in which its passages start."""
    packed = positions.to_numpy()
    mask = (1 << _REACH_BITS) - 1
    centre = packed >> 2 * _REACH_BITS
    return centre, centre - (packed >> _REACH_BITS & mask), centre - (packed & mask) + 1


def _spans_to_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens covered by their document's spans."""
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    doc_idx = spans.value_parent_indices().to_numpy()
    mask = np.zeros(offsets[-1], bool)
    mask[arrays.concat_ranges(offsets[doc_idx] + start, stop - start)] = True
    return mask


def _locate_flagged_tokens(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each flagged token's document index and its position in that document."""
    token_idx = np.flatnonzero(mask)
    doc_idx = np.searchsorted(offsets, token_idx, side="right") - 1
    return doc_idx, token_idx - offsets[doc_idx]


def _build_struct_lists(
    parent_idx: np.ndarray, n_lists: int, **fields: np.ndarray
) -> pa.Array:
    """Group entries, which must be sorted by ``parent_idx``, into ``n_lists`` lists of structs."""
    offsets = np.searchsorted(parent_idx, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _entries(lists: pa.Array) -> list[list[tuple]]:
    """Convert each list of structs to a list of tuples, treating null as an empty list."""
    fields = lists.flatten().flatten()
    entries = list(
        zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))
    )
    bounds = arrays.lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    return [entries[start:stop] for start, stop in zip(bounds, bounds[1:])]


def _merge_spans(spans: pa.Array) -> pa.Array:
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    parent_idx, start, stop = windows.find_covered_intervals(
        spans.value_parent_indices().to_numpy(), start, stop
    )
    return _build_struct_lists(parent_idx, len(spans), start=start, stop=stop)


def _deduplicated_text() -> Column:
    """Return ``text`` with its ``spans`` removed. Only texts with spans are sent to Python."""
    has_spans = col("spans").isNotNull()
    remove_spans_udf = arrow_udf(_remove_spans, "string").asNondeterministic()
    return coalesce(
        remove_spans_udf(when(has_spans, sanitized_text()), "spans"), "text"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and the whitespace after it, or on both sides if it ends the text."""
    results = [None] * len(texts)
    batch = pa.record_batch(
        {"text": texts, "spans": spans, "row": np.arange(len(texts))}
    )
    for sub_batch in arrays.rebatch_by_size([batch.drop_null()]):
        words = Words(sub_batch["text"])
        for doc_idx, (row_idx, doc_spans) in enumerate(
            zip(sub_batch["row"].to_pylist(), _entries(sub_batch["spans"]))
        ):
            text_start, text_stop = words.text_offsets[doc_idx : doc_idx + 2]
            word_starts = np.append(
                words.starts[words.offsets[doc_idx] : words.offsets[doc_idx + 1]],
                text_stop,
            )
            bounds = [
                text_start,
                *(word_starts[word_idx] for span in doc_spans for word_idx in span),
                text_stop,
            ]
            remaining = b"".join(
                words.data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])
            )
            results[row_idx] = (
                remaining.rstrip() if bounds[-2] == text_stop else remaining
            )
    return pa.array(results, pa.string())
