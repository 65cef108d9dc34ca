"""Queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tierlake.llm import language_id, packing, text_measures, token_files, toxicity
from tierlake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, in_fold
from tierlake.llm.decontamination import flag_contamination
from tierlake.llm.jaccard_join import JaccardJoin
from tierlake.llm.quality import evaluate_quality
from tierlake.llm.substring_dedup import SubstringDedup
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.tokenizing import Vocabulary
from tierlake.plans.lineage import shuffle_cleanup, keeping_only_result, new_temp_path
from tierlake.session import configured

CONTEXT_TOKENS = 4_096
END_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin().classes(DOCUMENTS.read(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier ones and report what was removed per document."""
    return SubstringDedup().report(DOCUMENTS.read(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty cache."""
    docs = DOCUMENTS.read(spark, data_dir)
    cache_path = new_temp_path(spark, "token-counts")
    counts = count_tokens(docs, Vocabulary.read(PIECE_VOCABULARY), cache_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the training sequences."""
    return build_packing_layout(DOCUMENTS.read(spark, data_dir))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk the documents and assign sequence positions, replacing token ids with a checksum."""
    chunks = packing.chunk_documents(
        docs, Vocabulary.read(WORD_VOCABULARY), END_ID, CONTEXT_TOKENS
    )
    return packing.place_pieces(_with_checksums(chunks), CONTEXT_TOKENS)


def write_training_sequences(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write sequences padded with the end id to a new Parquet directory and return their layout."""
    chunks = packing.chunk_documents(
        docs, Vocabulary.read(WORD_VOCABULARY), END_ID, CONTEXT_TOKENS
    )
    # Token ids have few repeated byte sequences, so compressing them requires entropy coding.
    zstd_config = configured(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    )
    with zstd_config, shuffle_cleanup(docs.sparkSession):
        # Placement and assembly both shuffle the ids; free the first shuffle before the second.
        placed_chunks = keeping_only_result(packing.place_pieces)(
            chunks, CONTEXT_TOKENS
        )
        packing.assemble_sequences(placed_chunks, CONTEXT_TOKENS, END_ID).write.parquet(
            output_dir
        )
    return _with_checksums(placed_chunks)


def _with_checksums(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.train_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(2, 4)
    models = language_id.train_language_models(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rules."""
    metrics = [
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    ]
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluate_quality(DOCUMENTS.read(spark, data_dir), report=metrics).select(
        "doc_id",
        *(metric.__name__ for metric in metrics),
        base_failed.alias("base_failed"),
        "kept",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    docs = DOCUMENTS.read(spark, data_dir)
    output_dir = new_temp_path(spark, "token-files")
    token_files.write_token_files(docs, Vocabulary.read(WORD_VOCABULARY), 1, output_dir)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    return flag_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
