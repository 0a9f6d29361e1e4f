"""A learned quality filter: boosted trees over text features.

Feature extraction and scoring run on the executors without a shuffle. The trees are
fitted on a sample of labelled documents whose size is configurable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.boosting import Forest, fit_forest
from tierlake.llm.cluster import broadcast_if_small, select_id_and_text
from tierlake.llm.words import STOP_WORDS, Words, rebatch_by_size, slice_bounds
from tierlake.tasks import distribute_package

MAX_TRAINING_ROWS = 30_000
QUALITY_THRESHOLD = 0.3

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "symbols": b"#*$%&<>@^~=+_\\{}[]",
    "bars": b"|/",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

FEATURE_NAMES = (
    "words",
    "lines",
    "word_length",
    "words_per_line",
    "stop_words",
    "long_words",
    "echoed_words",
    "distinct_words",
    "distinct_phrases",
    "distinct_lines",
    "finished_lines",
    *_BYTE_CLASSES,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> Forest:
    """Fit a model that predicts ``labels.quality`` (0 or 1, by ``doc_id``) on at most ``max_training_rows`` documents.

    Sampling uses a hash of the id, so it is deterministic. Null labels and null ids are skipped.
    Multiple labels for an id are averaged, and documents are deduplicated by id. With
    no labelled documents, the model scores everything 0.5.
    """
    distribute_package(docs.sparkSession)
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("double")
    ).dropna()
    matched_labels = valid_labels.join(
        select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = matched_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            features = pa.array(
                list(extract_text_features(batch["text"])), pa.list_(pa.float64())
            )
            yield batch.drop_columns("text").append_column("statistics", features)

    labelled = select_id_and_text(docs).join(
        broadcast_if_small(sample, max_training_rows), "doc_id"
    )
    with_features = labelled.mapInArrow(
        extract_batch_features, "doc_id bigint, label double, statistics array<double>"
    )
    deduplicated = with_features.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(
        features, table["label"].to_numpy(), n_trees, depth, learning_rate
    )


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, so identical texts get identical scores. Null is scored as empty text.
    Existing ``score`` and ``predicted`` columns are replaced; others pass through. Empty input gives empty output.
    """
    distribute_package(docs.sparkSession)

    def score(texts: pa.Array) -> pa.Array:
        predictions = [
            model.predict(extract_text_features(texts[start:end]))
            for start, end in slice_bounds(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *predictions]))

    # Marked nondeterministic only so that Spark does not evaluate the UDF again for a filter on its result.
    scored = docs.withColumn(
        "score",
        F.arrow_udf(score, "double").asNondeterministic()(F.col("text").cast("string")),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text: two counts, two means, and fractions of words, lines or bytes."""
    words = Words(texts)
    n_texts, n_words = len(texts), words.counts
    word_doc_indices = np.repeat(np.arange(n_texts), n_words)
    lengths = words.ends - words.starts

    def sum_per_doc(
        values: np.ndarray, doc_indices: np.ndarray = word_doc_indices
    ) -> np.ndarray:
        return np.bincount(doc_indices, values, n_texts)

    def count_distinct(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        index_bits = n_texts.bit_length()
        keys = np.sort(
            doc_indices << 63 - index_bits | (hashes >> index_bits + 1).astype(np.int64)
        )
        return sum_per_doc(np.diff(keys, prepend=-1) != 0, keys >> 63 - index_bits)

    word_line_indices = np.searchsorted(
        np.flatnonzero(words.bytes == ord("\n")), words.starts
    )
    line_starts = np.flatnonzero(np.diff(word_line_indices, prepend=-1))
    words_per_line = np.diff(line_starts, append=len(words))
    line_doc_indices = word_doc_indices[line_starts]
    n_lines = np.bincount(line_doc_indices, minlength=n_texts)
    line_end_bytes = words.bytes[words.ends[line_starts + words_per_line - 1] - 1]
    trigram_starts = words.windows(3)
    stop_word_hashes = Words(
        pa.array([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)])
    ).hashes
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(word_doc_indices, prepend=-1) == 0
    )
    n_word_bytes = sum_per_doc(lengths)
    ratios = [
        (n_word_bytes, n_words),
        (n_words, n_lines),
        (sum_per_doc(np.isin(words.hashes, stop_word_hashes)), n_words),
        (sum_per_doc(lengths > 16), n_words),
        (sum_per_doc(repeats_previous), n_words),
        (count_distinct(words.hashes, word_doc_indices), n_words),
        (
            count_distinct(
                words.passage_hashes(trigram_starts, 3),
                word_doc_indices[trigram_starts],
            ),
            n_words - 2,
        ),
        (
            count_distinct(
                words.passage_hashes(line_starts, words_per_line), line_doc_indices
            ),
            n_lines,
        ),
        (
            sum_per_doc(np.isin(line_end_bytes, list(b'.!?"')), line_doc_indices),
            n_lines,
        ),
        *((counts, n_word_bytes) for counts in _count_byte_classes(words)),
    ]
    return np.column_stack(
        [
            n_words,
            n_lines,
            *(
                numerator / np.maximum(denominator, 1)
                for numerator, denominator in ratios
            ),
        ]
    )


def _count_byte_classes(words: Words) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = np.frombuffer(words.data.translate(class_lookup.tobytes()), np.uint8)
    positions = np.flatnonzero(class_ids)
    n_texts = len(words.counts)
    doc_indices = np.repeat(
        np.arange(n_texts), np.diff(np.searchsorted(positions, words.text_starts))
    )
    flat_indices = (class_ids[positions].astype(np.int64) - 1) * n_texts + doc_indices
    return np.bincount(flat_indices, minlength=len(_BYTE_CLASSES) * n_texts).reshape(
        -1, n_texts
    )
