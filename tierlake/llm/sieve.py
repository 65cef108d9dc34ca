"""Prefilter joins with a Bloom filter to avoid shuffling rows that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words, so it can be broadcast regardless of the key count.
SIEVE_WORDS = 1 << 21


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by whether their 64-bit key may be in ``build_side`` or definitely is not.

    Uses a Bloom filter with one bit per key, so the false positive rate rises as the filter fills.
    Consecutive keys share a word, which keeps the filter small for dense id ranges.
    """
    key_value = coalesce(col(key).cast("bigint"), lit(0))
    prefix_hash = xxhash64(shiftright(key_value, 6))
    word_idx = pmod(prefix_hash, lit(SIEVE_WORDS))
    bit_idx = (
        key_value.bitwiseXOR(shiftright(prefix_hash, 58)).bitwiseAND(63).cast("int")
    )
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bloom = build_side.groupBy(word_idx.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_match = (bloom["word"] == word_idx) & (
        bloom["bits"].bitwiseAND(bit_mask) != 0
    )
    return tuple(
        rows.join(broadcast(bloom), might_match, how) for how in ("semi", "anti")
    )


def join_by_id(docs: DataFrame, findings: DataFrame, how: str = "inner") -> DataFrame:
    """Inner, left or anti join documents on ``doc_id`` to a materialized table covering a subset.

    Only documents that pass a Bloom filter are shuffled. ``findings`` grows with the corpus, so it
    is never broadcast. The join is null-safe: null ids match each other.
    """
    candidates, unmatched = split_by_bloom_filter(docs, findings, "doc_id")
    condition = expr("docs.doc_id <=> findings.doc_id")
    joined = candidates.alias("docs").join(
        findings.hint("merge").alias("findings"), condition, how
    )
    if how == "anti":
        return joined.union(unmatched)
    joined = joined.drop(col("findings.doc_id"))
    if how == "inner":
        return joined
    null_columns = (lit(None) for _ in joined.columns[len(docs.columns) :])
    return joined.union(unmatched.select("*", *null_columns))
