"""Score documents with a recurrent language model trained on the corpus.

Tokens are ASCII-lowercased words plus one end token per document, each identified by a 64-bit key.
The most frequent words each have their own network unit. All other words are grouped into units by
their first two bytes, and share the unit's probability in proportion to their counts. Every word
in the corpus therefore has its own probability, while the counts table, which grows with the
corpus, stays distributed.

Training is data-parallel and covers every training token. Documents are hash-partitioned into a
few slices, and each slice across *trainers* that receive a configured number of tokens. Slices run
sequentially: each trainer fits a replica of the network to its documents, then the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.cluster import select_id_and_text
from tierlake.llm.recurrent import END, NUM_UNITS, Network, Trainer
from tierlake.llm.words import Words, rebatch_by_size, counts_to_offsets
from tierlake.scratch import materialize, materialized
from tierlake.tasks import distribute_package

SMOOTHING = 0.1

# Counts are broadcast for at most this many frequent words; rarer words are looked up with a join.
MAX_BROADCAST_WORDS = 1_000_000

_END_KEY = 0
_NUM_WORD_GROUPS = 256
_COUNT_BATCH_TOKENS = 4_000_000
_SCORE_BATCH_BYTES = 6 << 20
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_common bigint, base double, score double, "
    "rare array<struct<key: bigint, is_grouped: boolean>>"
)

# Weights are averaged in fixed point with this step size, so the result is independent of summation order.
_WEIGHT_STEP = 2.0**-50


@dataclass(frozen=True)
class Vocabulary:
    """Maps token keys to network units: ``END`` first, then the most frequent words, then groups for all others."""

    keys: np.ndarray
    group_mass: np.ndarray

    def units(self, keys: np.ndarray) -> np.ndarray:
        vocab_indices = pd.Index(self.keys).get_indexer(keys)
        return np.where(
            vocab_indices >= 0,
            vocab_indices,
            NUM_UNITS - _NUM_WORD_GROUPS + (keys & _NUM_WORD_GROUPS - 1),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the ``count`` of every ``key``; ``common`` is a bounded subset to broadcast."""

    counts: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    network: Network


def train_language_model(
    docs_df: DataFrame,
    hidden_size: int = 16,
    slices: int = 4,
    epochs: int = 1,
    trainer_tokens: int = 750_000,
    learning_rate: float = 0.02,
    seed: int = 0,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count all tokens in ``docs_df`` and train a network with ``hidden_size`` state features on them.

    Training runs for ``epochs`` full passes and averages the replicas ``slices`` times per epoch. The
    number of trainers scales with the corpus, with about ``trainer_tokens`` tokens each. The model is
    deterministic for the given rows and ``seed``, regardless of input order or partitioning.

    Null or empty text counts as a single end token, and long text is never truncated. Duplicate rows
    count once per occurrence. Empty input produces an untrained model with no known words.
    """
    distribute_package(docs_df.sparkSession)
    docs_df = select_id_and_text(docs_df)
    partial_counts_df = docs_df.select("text").mapInArrow(
        _count_tokens, "key bigint, count bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )
    common_words = _get_most_frequent_words(counts_df, broadcast_words)
    group_stats = (
        counts_df.groupBy(F.col("key").bitwiseAND(_NUM_WORD_GROUPS - 1))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )
    group_totals = np.zeros((2, _NUM_WORD_GROUPS), np.int64)
    for group_id, token_count, distinct_count in group_stats:
        group_totals[:, group_id] = token_count, distinct_count
    n_tokens, n_distinct = group_totals.sum(axis=1).tolist()

    vocabulary, unit_counts = _build_vocabulary(counts_df, group_totals)
    network = Network.initial(hidden_size, unit_counts, seed)
    n_trainers = math.ceil(n_tokens / (slices * trainer_tokens))
    n_rounds = epochs * slices if n_tokens else 0
    with materialized(_encode_documents(docs_df, vocabulary, seed)) as encoded_df:
        for round_index in range(n_rounds):
            slice_df = encoded_df.where(
                F.pmod("draw", F.lit(slices)) == round_index % slices
            )
            network = _train_and_average(
                slice_df,
                network,
                learning_rate * (1 - round_index / n_rounds),
                n_trainers,
                n_tokens,
            )
    return LanguageModel(
        counts_df, common_words, n_tokens, n_distinct, vocabulary, network
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full text, including the end token. ``base_score``
    is the smoothed unigram equivalent, and ``n_known`` is the number of tokens seen in training.
    Null or empty text counts as a single end token. Duplicate rows and rows with null ids are scored
    normally. Empty input produces empty output. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (model.common, model.vocabulary, model.network.hidden, model.network.weights)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, vocabulary, hidden_size, weights = broadcast_model.value
        common_index = pd.Index(common_words["key"].to_numpy())
        network = Network(hidden_size, weights)
        # The last entry is a placeholder for rare words, whose counts are joined in later.
        log_counts = np.append(
            np.log10(common_words["count"].to_numpy() + SMOOTHING), 0
        )
        for batch in rebatch_by_size(batches, _SCORE_BATCH_BYTES):
            yield _score_batch(batch, common_index, log_counts, vocabulary, network)

    scored_df = select_id_and_text(docs_df).mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    rare_scores_df = (
        partial_scores_df.select("row", F.inline("rare"))
        .join(model.counts, "key", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("n_rare"),
            F.sum(log_count).alias("rare_base"),
            F.sum(F.when(F.col("is_grouped"), log_count)).alias("rare_score"),
        )
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "row", "left")
        .fillna(0, ["n_rare", "rare_base", "rare_score"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.col("n_rare")).alias("n_known"),
            (F.col("base") + F.col("rare_base") - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (F.col("score") + F.col("rare_score")).alias("score"),
        )
    )


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token keys and the token count per text. A key's lowest byte is its word group."""
    words = Words(texts, lower=True)
    second_bytes = words.bytes[words.starts + 1] * (words.ends - words.starts > 1)
    group_ids = words.bytes[words.starts] * np.uint8(37) + second_bytes
    keys = (words.hashes << 8 | group_ids).view(np.int64)
    return np.insert(keys, words.offsets[1:], _END_KEY), words.counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_keys(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(key_arrays), return_counts=True)),
            ["key", "count"],
        )

    buffered_keys = []
    for batch in rebatch_by_size(batches):
        buffered_keys.append(compute_token_keys(batch["text"])[0])
        if sum(map(len, buffered_keys)) >= _COUNT_BATCH_TOKENS:
            yield count_keys(buffered_keys)
            buffered_keys = []
    if buffered_keys:
        yield count_keys(buffered_keys)


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return all words whose count reaches a power-of-two threshold, chosen to select at most ``limit`` words."""
    bit_length = F.length(F.bin("count"))
    min_bits, cumulative_words = math.inf, 0
    for n_bits, n_words in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words > limit:
            break
        min_bits = n_bits
    return counts_df.where(bit_length >= min_bits).toArrow().combine_chunks()


def _build_vocabulary(
    counts_df: DataFrame, group_totals: np.ndarray
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and smoothed unit counts, given the token and distinct word counts per group."""
    top_words = (
        counts_df.orderBy(F.col("key") != _END_KEY, F.desc("count"), "key")
        .limit(NUM_UNITS - _NUM_WORD_GROUPS)
        .toArrow()
    )
    keys = top_words["key"].to_numpy()
    top_counts = top_words["count"].to_numpy()
    token_counts, distinct_counts = group_totals - [
        np.bincount(keys & _NUM_WORD_GROUPS - 1, weights, _NUM_WORD_GROUPS)
        for weights in (top_counts, None)
    ]
    # Each group reserves the smoothing mass of one extra word for words not seen in training.
    group_mass = token_counts + SMOOTHING * (distinct_counts + 1)
    unit_counts = np.full(NUM_UNITS, 1e-9)
    unit_counts[: len(top_counts)], unit_counts[-_NUM_WORD_GROUPS:] = (
        top_counts,
        group_mass,
    )
    unit_counts[END] += SMOOTHING
    return (
        Vocabulary(keys if len(keys) else np.array([_END_KEY]), group_mass),
        unit_counts,
    )


def _encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, seed: int
) -> DataFrame:
    """Encode each document as int16 ``units``, with a seeded hash ``draw`` that sets its slice, trainer and order."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            keys, lengths = compute_token_keys(batch["text"])
            sequences = np.split(
                vocabulary.units(keys).astype(np.int16),
                counts_to_offsets(lengths)[1:-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "units": [seq.tobytes() for seq in sequences],
                }
            )

    encoded_df = docs_df.mapInArrow(encode_partition, "doc_id bigint, units binary")
    return encoded_df.select(
        F.xxhash64(F.lit(seed), "doc_id", "units").alias("draw"), "units"
    )


def _train_and_average(
    encoded_df: DataFrame,
    network: Network,
    learning_rate: float,
    n_trainers: int,
    n_tokens: int,
) -> Network:
    """Train one replica per trainer, then compute their token-weighted average with a two-stage aggregation."""
    hidden_size = network.hidden
    weights = network.weights

    def to_record_batch(token_count: int, weighted_sum: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"tokens": [token_count], "total": [weighted_sum.tobytes()]}
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = np.frombuffer(
            b"".join(seq for batch in batches for seq in batch["units"].to_pylist()),
            np.int16,
        )
        if len(units):
            trainer = Trainer(Network(hidden_size, weights), learning_rate)
            trainer.learn(units.astype(np.int64))
            scale = np.float64(len(units) / n_tokens / _WEIGHT_STEP)
            yield to_record_batch(
                len(units), (trainer.network.weights * scale).astype(np.int64)
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_count = 0
        weighted_sum = np.zeros(len(weights), np.int64)
        for batch in batches:
            token_count += sum(batch["tokens"].to_pylist())
            weighted_sum += sum(
                np.frombuffer(partial_sum.as_buffer(), np.int64)
                for partial_sum in batch["total"]
            )
        yield to_record_batch(token_count, weighted_sum)

    schema = "tokens bigint, total binary"
    trainer_id = F.pmod(F.xxhash64("draw"), F.lit(n_trainers)).cast("int")
    partitioned_df = encoded_df.repartitionById(
        n_trainers, trainer_id
    ).sortWithinPartitions("draw")
    sums_df = (
        partitioned_df.mapInArrow(train_partition, schema)
        .repartition(math.isqrt(n_trainers))
        .mapInArrow(merge_sums, schema)
    )
    token_count, weighted_sum = (
        next(merge_sums(sums_df.toArrow().to_batches())).to_pylist()[0].values()
    )
    if not token_count:
        return network
    return Network(
        hidden_size,
        (
            np.frombuffer(weighted_sum, np.int64)
            * (_WEIGHT_STEP * n_tokens / token_count)
        ).astype(np.float32),
    )


def _score_batch(
    batch: pa.RecordBatch,
    common_index: pd.Index,
    log_counts: np.ndarray,
    vocabulary: Vocabulary,
    network: Network,
) -> pa.RecordBatch:
    """Compute partial scores for each document, excluding the count terms of its ``rare`` tokens."""
    keys, lengths = compute_token_keys(batch["text"])
    units = vocabulary.units(keys)
    common_positions = common_index.get_indexer(keys)
    is_rare = common_positions < 0
    is_grouped = units >= NUM_UNITS - _NUM_WORD_GROUPS
    log_count = log_counts[common_positions]
    log_prob_in_group = np.where(
        is_grouped,
        log_count - np.log10(vocabulary.group_mass)[keys & _NUM_WORD_GROUPS - 1],
        0,
    )
    doc_starts = counts_to_offsets(lengths)[:-1]
    n_rare = np.add.reduceat(is_rare, doc_starts, dtype=np.int64)
    rare_tokens = pa.StructArray.from_arrays(
        [keys[is_rare], is_grouped[is_rare]], ["key", "is_grouped"]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": lengths,
        "n_common": lengths - n_rare,
        "base": np.add.reduceat(log_count, doc_starts),
        "score": np.add.reduceat(
            network.log_probabilities(units, lengths) / math.log(10)
            + log_prob_in_group,
            doc_starts,
        ),
        "rare": pa.ListArray.from_arrays(
            counts_to_offsets(n_rare).astype(np.int32), rare_tokens
        ),
    }
    return pa.record_batch(columns)
