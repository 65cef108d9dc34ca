"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The cheap quality filter runs first, and
document deduplication precedes substring deduplication, so the costliest stage sees the least text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tierlake.llm.corpus import BENCHMARK, DOCUMENTS, stored
from tierlake.llm.decontamination import drop_contaminated
from tierlake.llm.jaccard_join import JaccardJoin
from tierlake.llm.quality import drop_low_quality
from tierlake.llm.queries import write_training_sequences
from tierlake.llm.substring_dedup import SubstringDedup
from tierlake.plans.lineage import new_temp_path

SEQUENCES_SETTING = "spark.tierlake.sequences.dir"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the lowest ID, per near-duplicate cluster. Texts without words are kept."""
    return JaccardJoin().drop_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage and recompute ``n_chars``.

    Fully duplicated documents are dropped. Null, empty and short texts are left unchanged.
    """
    return (
        SubstringDedup().cut(docs).withColumn("n_chars", length("text").cast("bigint"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the training sequences and return the position of each document chunk within them.

    Output goes to the new directory set by ``SEQUENCES_SETTING``, defaulting to
    ``tierlake/sequences-*`` in the shared directory, and persists after the application exits.
    A null or empty text is encoded as just the end-of-text token.
    """
    output_dir = spark.conf.get(SEQUENCES_SETTING, None) or new_temp_path(
        spark, "sequences"
    )
    return write_training_sequences(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet.

    Extra columns pass through all stages but the last. Empty input produces empty output.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
