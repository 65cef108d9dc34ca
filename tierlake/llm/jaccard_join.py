"""Self-join of a corpus on the Jaccard similarity of word shingles.

Exact duplicates are first collapsed into one canonical document. Canonical documents that share an
LSH forest subtree are shuffled to the same task, which searches the subtree and verifies candidate
pairs against their shingle sets. A skewed subtree is split into blocks, and each pair of blocks (a
tile) is a unit of work of bounded size. Candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    xxhash64,
)

from tierlake.llm import arrays
from tierlake.llm.classes import local_connected_components, merge_duplicate_clusters
from tierlake.llm.corpus import deduplicate_by_id, stored, select_texts
from tierlake.llm.lsh_forest import TREE_SHIFT, LshForest, LshTries
from tierlake.llm.salting import HashSalting
from tierlake.llm.sieve import join_by_id
from tierlake.llm.words import hash_shingles
from tierlake.operators.joins import join_dimension
from tierlake.operators.skew import explode_salts, assign_salt
from tierlake.session import shuffle_partitions

_TILE_KEYS = ("node", "low_block", "high_block")
_EPSILON = 1e-9
_SHINGLES_PER_MATMUL = 2_048


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts of any length are lowercased and split on whitespace into shingles of ``shingle_words``
    words. A shorter text is a single shingle. Null texts and texts without words match nothing.
    Rows are deduplicated by id, keeping the maximum text, and rows with a null id are ignored.
    Each block is limited to roughly ``block_docs`` documents and ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    forest: LshForest = LshForest()
    block_docs: int = 1_024
    block_shingles: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

        ``class_id`` is the lowest id in the document's connected component. ``n_links`` is the
        number of other documents that are similar to it, including its exact duplicates.
        """
        doc_digests, canonical_docs, tiles = self._index(deduplicate_by_id(docs))
        schema = "doc_id bigint, links bigint, leader bigint"
        link_stats = stored(tiles.mapInArrow(self._sum_links, schema))
        cluster_roots = merge_duplicate_clusters(
            link_stats.filter("leader < doc_id").select("doc_id", "leader")
        )
        link_counts = link_stats.groupBy("doc_id").agg(F.sum("links").alias("links"))
        clusters = canonical_docs.join(link_counts, "doc_id", "left").join(
            cluster_roots, "doc_id", "left"
        )
        clusters = clusters.select(
            "digest",
            coalesce("leader", "doc_id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        return join_dimension(
            doc_digests, clusters, ["digest"], sized_like=doc_digests
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the similar pairs of canonical documents and each document's canonical id.

        The first DataFrame has ``left_id``, a higher ``right_id`` and their ``similarity``. The
        second maps ``doc_id`` to ``original_id``, the lowest id among its exact duplicates.
        """
        doc_digests, canonical_docs, tiles = self._index(deduplicate_by_id(docs))
        canonical_ids = canonical_docs.select(
            "digest", col("doc_id").alias("original_id")
        )
        id_mapping = join_dimension(doc_digests, canonical_ids, ["digest"]).select(
            "doc_id", coalesce("original_id", "doc_id").alias("original_id")
        )
        schema = "left_id bigint, right_id bigint, similarity double"
        return tiles.mapInArrow(self._list_links, schema), id_mapping

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-id row of each cluster and all rows with a null id, with all columns."""
        docs = deduplicate_by_id(docs)
        duplicates = stored(
            self.classes(docs).filter("class_id < doc_id").select("doc_id")
        )
        return join_by_id(docs, duplicates, "anti")

    def _index(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return document digests, the canonical document per digest, and texts sorted by tile."""
        texts = select_texts(docs).dropna(subset="doc_id")
        schema = "doc_id bigint, digest binary, shingles bigint, nodes array<bigint>"
        sketches = stored(texts.mapInArrow(self._sketch, schema))
        canonical_docs = stored(
            sketches.filter("shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("shingles").alias("shingles"),
                first("nodes").alias("nodes"),
            )
        )
        doc_nodes = canonical_docs.select(
            "doc_id", "copies", "shingles", explode("nodes").alias("node")
        )
        num_blocks = greatest(
            count("*") / self.block_docs, F.sum("shingles") / self.block_shingles
        )
        shared_nodes = stored(
            doc_nodes.groupBy("node")
            .agg(
                count("*").alias("rows"),
                bit_xor(xxhash64("doc_id")).alias("members"),
                least(ceil(num_blocks), count("*")).alias("blocks"),
            )
            .filter("rows > 1")
        )
        # Deduplicate nodes with the same members: the one in the first tree covers all their pairs.
        distinct_nodes = shared_nodes.groupBy("rows", "members", "blocks").agg(
            F.min("node").alias("node")
        )
        salting = HashSalting(shared_nodes, "node")
        candidates = stored(
            salting.join(
                doc_nodes.drop("shingles"), distinct_nodes.select("node", "blocks")
            )
        )
        block = assign_salt("blocks", "doc_id")
        tiles = (
            join_by_id(texts, candidates)
            .select("*", explode_salts("blocks").alias("other"))
            .select(
                "node",
                least(block, "other").alias("low_block"),
                greatest(block, "other").alias("high_block"),
                block.alias("block"),
                "doc_id",
                "copies",
                "text",
            )
            .repartitionByRange(shuffle_partitions(docs.sparkSession), *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "doc_id")
        )
        return sketches.select("doc_id", "digest"), canonical_docs, tiles

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth = self.forest.shortest_prefix(self.threshold)
        for rows in arrays.rebatch_by_size(batches):
            hashes, offsets = hash_shingles(rows["text"], self.shingle_words)
            hash_sums = [
                arrays.reduce_lists(np.add, values, offsets, np.uint64(0))
                for values in (hashes, arrays.mix64(hashes))
            ]
            nodes = self.forest.nodes(
                self.forest.labels(hashes, np.unique(offsets)), depth
            )
            node_counts = (np.diff(offsets) > 0) * self.forest.trees
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "digest": arrays.to_binary(
                        np.column_stack(hash_sums), 2 * np.arange(len(offsets))
                    ),
                    "shingles": np.diff(offsets),
                    "nodes": pa.ListArray.from_arrays(
                        arrays.lengths_to_offsets(node_counts), nodes.ravel()
                    ),
                }
            )

    def _sum_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left_idx, right_idx, _ in self._links(batches):
            ids, doc_idx = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
            copies = rows["copies"].to_numpy()
            link_counts = np.zeros(len(ids), np.int64)
            np.add.at(link_counts, doc_idx[left_idx], copies[right_idx])
            np.add.at(link_counts, doc_idx[right_idx], copies[left_idx])
            cluster_roots = ids[
                local_connected_components(
                    len(ids), doc_idx[left_idx], doc_idx[right_idx]
                )
            ]
            link_stats = pa.record_batch(
                {"doc_id": ids, "links": link_counts, "leader": cluster_roots}
            )
            yield link_stats.filter(link_counts > 0)

    def _list_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, left_idx, right_idx, similarity in self._links(batches):
            left_ids, right_ids = np.sort(
                rows["doc_id"].to_numpy()[np.stack([left_idx, right_idx])], axis=0
            )
            yield pa.record_batch(
                {"left_id": left_ids, "right_id": right_ids, "similarity": similarity}
            )

    def _links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield batches of whole tiles with the row indices and similarity of each matched pair."""
        for batch in arrays.rebatch_by_group(batches, *_TILE_KEYS):
            bounds = arrays.runs(*(batch[key].to_numpy() for key in _TILE_KEYS))
            tile_bytes = arrays.reduce_lists(
                np.add, pc.binary_length(batch["text"]).to_numpy(), bounds
            )
            for tile_slice in arrays.slices_by_size(tile_bytes, arrays.CHUNK_BYTES):
                rows = batch[bounds[tile_slice.start] : bounds[tile_slice.stop]]
                yield rows, *map(np.concatenate, zip(*self._links_by_tile(rows)))

    def _links_by_tile(self, rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        shingle_sets, labels = [], []
        for chunk in arrays.rebatch_by_size([rows]):
            hashes, offsets = hash_shingles(chunk["text"], self.shingle_words)
            sorted_shingles = map(np.sort, np.split(hashes, offsets[1:-1]))
            shingle_sets += [
                shingles[arrays.runs(shingles)[:-1]] for shingles in sorted_shingles
            ]
            labels.append(self.forest.labels(hashes, offsets))
        labels = np.concatenate(labels)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        node, low_block, high_block, block = (
            rows[name].to_numpy() for name in (*_TILE_KEYS, "block")
        )
        depth = self.forest.shortest_prefix(self.threshold)
        bounds = arrays.runs(node, low_block, high_block).tolist()
        for start, stop in zip(bounds, bounds[1:]):
            tile = slice(start, stop)
            left, right = (
                np.flatnonzero(block[tile] == side[start])
                for side in (low_block, high_block)
            )
            left_sizes = sizes[tile][left, None]
            right_sizes = sizes[tile][right]
            size_sums = left_sizes + right_sizes
            min_overlap = np.ceil(
                size_sums * (self.threshold / (1 + self.threshold)) - _EPSILON
            )
            candidate_mask = min_overlap <= np.minimum(left_sizes, right_sizes)
            if low_block[start] == high_block[start]:
                candidate_mask &= left[:, None] < right
            tries = LshTries(labels[tile], left, right)
            # Skip pairs that also collide in an earlier tree, since they are handled there.
            candidate_mask &= ~tries.meet(depth, slice(node[start] >> TREE_SHIFT))
            left_idx, right_idx = np.nonzero(
                tries.search(
                    self.forest, candidate_mask, min_overlap / (size_sums - min_overlap)
                )
            )
            overlap = _intersection_sizes(
                shingle_sets[tile], left[left_idx], right[right_idx]
            )
            is_match = overlap >= min_overlap[left_idx, right_idx]
            left_idx = left_idx[is_match]
            right_idx = right_idx[is_match]
            overlap = overlap[is_match]
            similarity = overlap / (size_sums[left_idx, right_idx] - overlap)
            yield start + left[left_idx], start + right[right_idx], similarity


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of shingle sets.

    The sizes come from multiplying the binary set-by-shingle incidence matrix by its transpose.
    Only shingles that occur in more than one set need a column.
    """
    if not len(left_idx):
        return np.zeros(0, np.int64)
    used_mask = np.zeros(len(shingle_sets), bool)
    used_mask[left_idx] = used_mask[right_idx] = True
    set_to_row = np.cumsum(used_mask) - 1
    shingle_sets = [
        shingles for shingles, is_used in zip(shingle_sets, used_mask) if is_used
    ]
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes, kind="stable")
    doc_freq = np.diff(arrays.runs(hashes[order]))
    row_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    row_idx = row_idx[order[np.repeat(doc_freq > 1, doc_freq)]]
    offsets = arrays.lengths_to_offsets(doc_freq[doc_freq > 1])
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    for column in range(0, len(offsets) - 1, _SHINGLES_PER_MATMUL):
        chunk_offsets = offsets[column : column + _SHINGLES_PER_MATMUL + 1]
        matrix = np.zeros((len(shingle_sets), len(chunk_offsets) - 1), np.float32)
        matrix[
            row_idx[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.parent_indices(chunk_offsets),
        ] = 1
        overlaps += matrix @ matrix.T
    return overlaps[set_to_row[left_idx], set_to_row[right_idx]].astype(np.int64)
