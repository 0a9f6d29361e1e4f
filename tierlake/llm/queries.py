"""Predefined jobs over a directory with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.

Each job takes ``(spark, data_dir)``, applies one operator to all documents, and returns per-document
results. Texts and token ids are returned as checksums so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import (
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    search,
    substrings,
    token_files,
)
from tierlake.llm.boosting import Forest
from tierlake.llm.tokens import tokenizer_path
from tierlake.llm.words import single_spaced
from tierlake.scratch import create_scratch_dir

SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``num_folds`` folds. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier, holding out one fifth of the labels for evaluation."""
    return quality_model.fit_quality_model(
        docs, read_labels(docs.sparkSession, data_dir).filter(~is_held_out(5))
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's span and token id checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path("word_bpe_49k.json"),
        1,
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word passages, and return word counts and a checksum of the remaining text."""
    deduped_df = substrings.remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 3-word shingles have a Jaccard similarity of at least 0.85."""
    config = near_duplicates.SimilarityConfig(width=3, threshold=0.85)
    return near_duplicates.near_duplicate_groups(
        read_documents(spark, data_dir), config
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and score every document."""
    docs = read_documents(spark, data_dir)
    scored_df = quality_model.score_quality(docs, train_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 5, 2 and 1, and return the number of words sampled per document."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.documents.join(
        plan.sources, F.col("sources")[0].eqNullSafe(F.col("source"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences, and return the sequence and offset of each document chunk."""
    docs = read_documents(spark, data_dir)
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    packed_df = packing.assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the corpus and use it to score every document."""
    docs = read_documents(spark, data_dir)
    model = language_model.train_language_model(docs.filter(~is_held_out(10)))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the default quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of the other rules.
    """
    evaluated_df = quality_rules.apply_quality_rules(read_documents(spark, data_dir))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = F.array(F.lit("words"), F.lit("repeated_word_share"))
    return evaluated_df.select(
        "doc_id",
        *(F.col("counts")[name].alias(name) for name in count_fields),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item, as candidates for contamination."""
    index = search.build_index(read_documents(spark, data_dir))
    return search.search(
        index, spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=20
    )
