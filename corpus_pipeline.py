"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet``
and ``labels.parquet``. All stages except the last preserve the input columns. Each result is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor does not recompute earlier stages.

Every stage handles nulls, empty texts, duplicate rows, extra columns and empty input, and processes
very long texts without truncation. See the underlying operators for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import build_session
from tierlake.functions.columns import named
from tierlake.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_model,
    queries,
    substrings,
)
from tierlake.llm.cluster import unique_column_name
from tierlake.llm.tokens import tokenizer_path
from tierlake.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. If there are no labels, all documents are kept.

    The threshold is inclusive. Null text is scored as empty text, and identical texts get the same score.
    """
    row_col = unique_column_name(docs, "row")
    model = queries.train_quality_model(docs, sf_dir)
    scored_df = quality_model.score_quality(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    return scored_df.filter("predicted = 1").select(f"{row_col}.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on 5-word shingles), keeping the smallest id in each group.

    Ties on id are broken by the smallest text. Texts with no words are not deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and drop documents that lose all their words.

    Every occurrence is removed, including the first. Null and empty texts pass through unchanged.
    """
    passthrough_cols = [named(name) for name in docs.columns if name != "text"]
    cleaned_df = substrings.remove_duplicate_substrings(
        docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("given"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("given")["n_chars"]
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    filtered_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(
        *(
            updated_cols.get(name, F.col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target weight. Copies keep their id.

    Ties are broken by a seeded hash. Null counts as its own source, and texts with no words are dropped.
    """
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into sequences of at most 1024 tokens.

    Only documents over that limit are split. Null or empty text is encoded as just the end token.
    """
    return packing.pack_documents(
        docs, tokenizer_path(queries.PACKING_TOKENIZER), queries.PACKING_END_ID
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the training sequences."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
