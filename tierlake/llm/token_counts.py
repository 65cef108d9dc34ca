"""Count tokens using a content-addressed cache to avoid encoding the same text twice."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, xxhash64

from tierlake.llm.arrays import rebatch_by_size
from tierlake.llm.corpus import stored, select_texts
from tierlake.llm.sieve import split_by_bloom_filter
from tierlake.llm.tokenizing import Vocabulary
from tierlake.operators.joins import join_dimension
from tierlake.sources.files import exists
from tierlake.sources.tables import read_parquet

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 text size) and ``n_tokens`` for each row.

    Counts are cached by the SHA-256 digest of the tokenizer-normalized text, with one directory per
    tokenizer version. For each cache miss, only one text is fetched and encoded, and its count is
    appended. An interrupted run never appends incorrect counts, and a digest appended by multiple
    runs is deduplicated on read.

    A null or empty text has 0 bytes and 0 tokens, and texts are never truncated. Duplicate rows
    and rows with duplicate or null ids each get the count for their own text.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={vocabulary.version()}"

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.load()
        for batch in rebatch_by_size(batches):
            normalized = map(tokenizer.normalize, batch["text"].to_pylist())
            digests = [hashlib.sha256(text.encode()).digest() for text in normalized]
            yield batch.drop_columns("text").append_column("digest", pa.array(digests))

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.load()
        for batch in rebatch_by_size(batches):
            text_by_digest = dict(
                zip(batch["digest"].to_pylist(), batch["text"].to_pylist())
            )
            counts = [
                len(ids) for ids in tokenizer.encode(list(text_by_digest.values()))
            ]
            yield pa.record_batch({"digest": list(text_by_digest), "n_tokens": counts})

    # Hash both columns so that the join key identifies a row even if its id is null or not unique.
    row_key = struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))
    texts = select_texts(docs).withColumn("row", row_key)
    doc_digests = stored(
        texts.withColumn("n_bytes", octet_length("text").cast("bigint")).mapInArrow(
            compute_digests,
            "doc_id bigint, row struct<id: bigint, text: bigint>, n_bytes bigint, digest binary",
        )
    )
    first_row = F.min(struct("doc_id", "row")).alias("first")
    misses = doc_digests.groupBy("digest").agg(first_row).select("digest", "first.*")
    if exists(spark, cache_path):
        misses = misses.join(
            read_parquet(spark, CACHE_SCHEMA, cache_path), "digest", "anti"
        )
    misses = stored(misses)
    candidate_texts, _ = split_by_bloom_filter(texts, misses, "doc_id")
    uncached_texts = candidate_texts.join(misses, "row").select("digest", "text")
    uncached_texts.mapInArrow(compute_counts, CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)

    cached = read_parquet(spark, CACHE_SCHEMA, cache_path)
    counts = cached.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_dimension(doc_digests.drop("row"), counts, ["digest"]).drop("digest")
