"""Read and write a tokenized corpus as binary shards.

A shard is a sequence of little-endian 64-bit words: the magic ``SIMPLE8B``, seven section lengths,
and then the sections: document ids, document offsets into the shard's token ids, code words, their
block offsets, escape words, their block offsets, and the number of escapes before each block.

Each task attempt writes its shards under unique names. Only shards listed in the ``manifest``
Parquet table belong to the corpus, so partial writes from a lost executor are never included.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tierlake.llm.arrays import to_binary, lengths_to_offsets, slices_by_size
from tierlake.llm.corpus import stored, select_texts
from tierlake.llm.simple8b import CodedIds, Packed
from tierlake.llm.tokenizing import DocumentEncoder, EncodedBatch, Vocabulary
from tierlake.operators.sequences import with_window_columns
from tierlake.session import shuffle_partitions
from tierlake.sources.files import qualify_path, exists
from tierlake.sources.tables import read_parquet

MAGIC = b"SIMPLE8B"
MANIFEST_SCHEMA = (
    "file string, start bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
_NUM_SECTIONS = 7
_TOKENS_PER_READ = 1 << 18


@dataclass(frozen=True)
class Shard:
    """The document ids, token offsets and compressed token ids of consecutive documents."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    coded: CodedIds

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        codes = self.coded.codes
        escaped = self.coded.escaped
        sections = [self.doc_ids, self.offsets, codes.words, codes.block_offsets]
        sections += [escaped.words, escaped.block_offsets, self.coded.escape_offsets]
        lengths = np.array([len(section) for section in sections])
        return b"".join(
            [MAGIC, *(part.astype("<u8").tobytes() for part in (lengths, *sections))]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard without decoding its token ids."""
        lengths, body = np.split(
            np.frombuffer(content[len(MAGIC) :], "<i8"), [_NUM_SECTIONS]
        )
        if (
            not content.startswith(MAGIC)
            or len(lengths) < _NUM_SECTIONS
            or lengths.sum() != len(body)
        ):
            raise ValueError("not a whole token shard")
        sections = np.split(body, np.cumsum(lengths)[:-1])
        (
            doc_ids,
            offsets,
            codes,
            code_blocks,
            escaped,
            escaped_blocks,
            escape_offsets,
        ) = sections
        codes = Packed(codes.view("<u8"), code_blocks)
        escaped = Packed(escaped.view("<u8"), escaped_blocks)
        return cls(doc_ids, offsets, CodedIds(codes, escaped, escape_offsets))


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    output_dir: str,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` by ascending ``doc_id``; return the manifest.

    The manifest lists each ``file`` with its global token offset (``start``) and sizes. Shards hold
    about ``shard_tokens`` tokens, but documents are never split. A null or empty text produces only
    ``end_id``. Rows with the same id are all written, ordered by text hash. Rows with a null id
    cannot be ordered and are skipped. Raises ``FileExistsError`` if a corpus already exists there.
    """
    spark = docs.sparkSession
    if exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    uri = _to_arrow_uri(spark, output_dir)
    encoder = DocumentEncoder(spark, vocabulary, end_id)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        for shard_idx, shard in enumerate(_iter_shards(encoder(batches), shard_tokens)):
            name = f"shard-{partition_id:07d}-{shard_idx:06d}-{uuid.uuid4().hex}.s8b"
            with file_system.open_output_stream(f"{path}/{name}") as file:
                n_bytes = file.write(shard.to_bytes())
            sizes = {"n_docs": len(shard.doc_ids), "n_tokens": shard.offsets[-1]}
            yield pa.RecordBatch.from_pylist(
                [{"file": name, **sizes, "n_bytes": n_bytes}]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    shards = stored(
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .repartitionByRange(shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards, "file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
        )
        .withColumn("folder", lit(output_dir))
    )
    n_tokens = col("n_tokens")
    running_totals = with_window_columns(
        shards, ["folder"], ["file"], running={"stop": n_tokens}
    )
    manifest = running_totals.select(
        *shards.columns, (col("stop") - n_tokens).alias("start")
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_parquet(spark, MANIFEST_SCHEMA, f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian uint32 values, including the end-of-document token.
    """
    uri = _to_arrow_uri(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(f"{path}/{entry['file']}") as file:
                shard = Shard.from_bytes(file.readall())
            for doc_slice in slices_by_size(np.diff(shard.offsets), _TOKENS_PER_READ):
                offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                ids = shard.coded.ids(int(offsets[0]), int(offsets[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary(ids, offsets - offsets[0]),
                    }
                )

    manifest = read_parquet(spark, MANIFEST_SCHEMA, f"{input_dir}/manifest")
    shards = manifest.repartitionByRange(shuffle_partitions(spark), "start")
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _iter_shards(
    encoded_batches: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(parts: list[tuple[np.ndarray, ...]]) -> Shard:
        doc_ids, lengths, ids = map(np.concatenate, zip(*parts))
        return Shard(doc_ids, lengths_to_offsets(lengths), CodedIds.of(ids))

    buffer, n_tokens = [], 0
    for batch, ids, offsets in encoded_batches:
        doc_ids, lengths = batch["doc_id"].to_numpy(), np.diff(offsets)
        for doc_slice in slices_by_size(lengths, shard_tokens):
            start = offsets[doc_slice.start]
            stop = offsets[doc_slice.stop]
            buffer.append((doc_ids[doc_slice], lengths[doc_slice], ids[start:stop]))
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield build_shard(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield build_shard(buffer)


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow file systems accept."""
    return quote(qualify_path(spark, path).replace("s3a://", "s3://", 1), safe=":/@")
