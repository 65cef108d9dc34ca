"""Corpus table definitions and preprocessing helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from tierlake.plans.lineage import shuffle_cleanup, materialize
from tierlake.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, plus all rows with a null id.

    The ids are checked for duplicates first, so no text is shuffled if they are already unique.
    """
    has_id = col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    keyed_df = docs.filter(has_id).select(
        "doc_id", sanitized_text(), struct("*").alias("row")
    )
    max_row = max_by("row", struct("text", to_json("row"))).alias("row")
    return (
        keyed_df.groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to build it."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
