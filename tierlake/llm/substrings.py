"""Exact substring deduplication across a corpus, using Aho-Corasick automata.

A *window* is a run of consecutive words. Documents are hash-partitioned once into small shards, and then:

1. **Seeding.** A window's *seed* is its minimizer, the smallest hash of its n-grams, so equal windows
   have equal seeds. Consecutive windows usually share a seed and form a *span* (the ``stretch``
   column). Counting seeds, about one per dozen words, filters out text that cannot be duplicated.
2. **Verification.** Spans with a duplicate seed are shuffled to the same bucket and compared by text.
   Confirmed duplicate passages are sent back to the shards they came from.
3. **Matching.** Each shard compiles its passages into automata and scans the full text of its
   documents, which finds every occurrence.

Seeds and spans are pre-aggregated within each shard, so even a very frequent passage costs one row
per shard. To limit skew, spans with a hot seed are split into individual windows.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tierlake.functions.columns import named
from tierlake.llm.cluster import compute_corpus_size, get_shuffle_partitions
from tierlake.llm.words import (
    Words,
    counts_to_offsets,
    ranges,
    find_true_runs,
    slice_bounds,
)
from tierlake.tasks import distribute_package

WINDOW_SIZE = 35
SHARD_BYTES = 2 << 20
HOT_SEED_THRESHOLD = 5_000

# An automaton needs about 80 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 1 << 20

# Longer words are matched by their digest, because an automaton is as deep as its longest passage.
_MAX_WORD_BYTES = 128
_LONG_WORD_PATTERN = re.compile(rb"\S{%d,}" % (_MAX_WORD_BYTES + 1))

_SPANS_TYPE = pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
_REMOVAL_STATS_SCHEMA = from_arrow_schema(
    pa.schema(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "removed_spans": _SPANS_TYPE}
    )
)


class _MinimizerSpans(NamedTuple):
    seeds: np.ndarray
    firsts: np.ndarray
    n_windows: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    window_size: int = WINDOW_SIZE,
    shard_bytes: int = SHARD_BYTES,
    hot_seed: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every word in a window that occurs more than once in the corpus.

    All occurrences are removed, and duplicates are detected on the original input. Words are compared
    exactly; whitespace is ignored for matching and preserved around the remaining words. Adds
    ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets), replacing columns with
    those names; others pass through. ``shard_bytes`` and ``hot_seed`` affect performance only.

    Null text stays null and has no words. Text shorter than the window is unchanged, and very long text
    is searched in full. Every row is a separate document regardless of its id, so repeated rows count as
    duplicates of each other. Empty input returns an empty DataFrame.
    """
    if window_size < 2:
        raise ValueError("a window has at least two words")
    spark = docs.sparkSession
    distribute_package(spark)
    num_shards = compute_corpus_size(docs).shards(
        shard_bytes, at_least=get_shuffle_partitions(spark)
    )
    replaced_columns = {"text", *_REMOVAL_STATS_SCHEMA.names}
    aliases = {
        name: f"column_{i}"
        for i, name in enumerate(docs.columns)
        if name.lower() not in replaced_columns
    }
    sharded_df = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).alias("shard"),
        F.col("text").cast("string"),
        *(named(name).alias(alias) for name, alias in aliases.items()),
    )

    def cogroup_by_shard(
        other_df: DataFrame, func, schema: StructType | str
    ) -> DataFrame:
        return (
            sharded_df.groupBy("shard")
            .cogroup(other_df.groupBy("home"))
            .applyInArrow(func, schema)
        )

    seeds_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _count_seeds(shard, window_size),
        "home bigint, seed bigint, copies bigint",
    )
    totals_df = seeds_df.select(
        "home", "seed", F.sum("copies").over(Window.partitionBy("seed")).alias("total")
    )
    duplicate_seeds_df = totals_df.where("total > 1").select(
        "home", "seed", (F.col("total") > hot_seed).alias("is_hot")
    )
    candidates_df = cogroup_by_shard(
        duplicate_seeds_df,
        lambda shard, duplicate_seeds: _extract_candidate_spans(
            shard, duplicate_seeds, window_size, num_shards
        ),
        "bucket bigint, home bigint, stretch binary, copies bigint",
    )
    passages_df = candidates_df.groupBy("bucket").applyInArrow(
        lambda bucket: _verify_duplicate_passages(bucket, window_size),
        "home bigint, passage binary",
    )
    cleaned_df = cogroup_by_shard(
        passages_df,
        _remove_passages,
        StructType([*sharded_df.schema, *_REMOVAL_STATS_SCHEMA]),
    )
    input_columns = [
        name for name in docs.columns if name.lower() not in _REMOVAL_STATS_SCHEMA.names
    ]
    return cleaned_df.select(
        *(F.col(aliases.get(name, "text")).alias(name) for name in input_columns),
        *_REMOVAL_STATS_SCHEMA.names,
    )


def _find_minimizer_spans(words: Words, window_size: int) -> _MinimizerSpans:
    """Find runs of consecutive windows whose leftmost minimum-hash n-gram is the same occurrence."""
    window_starts = words.windows(window_size)
    if not len(window_starts):
        return _MinimizerSpans(np.empty(0, np.int64), window_starts, window_starts)
    ngram_size = max(window_size // 3, 1)
    ngram_hashes = words.passage_hashes(
        np.arange(len(words) - ngram_size + 1), ngram_size
    ).view(np.int64)
    rolling_min, width = ngram_hashes, 1
    while step := min(width, window_size - ngram_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    seeds = rolling_min[window_starts]
    extends_span = (
        (np.diff(window_starts) == 1)
        & (seeds[1:] == seeds[:-1])
        & (ngram_hashes[window_starts[:-1]] != seeds[:-1])
    )
    run_starts = np.flatnonzero(np.concatenate([[True], ~extends_span]))
    return _MinimizerSpans(
        seeds[run_starts],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _count_seeds(shard: pa.Table, window_size: int) -> pa.Table:
    seeds, counts = np.unique(
        _find_minimizer_spans(Words(shard["text"]), window_size).seeds,
        return_counts=True,
    )
    return pa.table(
        {
            "home": np.full(len(seeds), shard["shard"][0].as_py()),
            "seed": seeds,
            "copies": counts,
        }
    )


def _extract_candidate_spans(
    shard: pa.Table, duplicate_seeds: pa.Table, window_size: int, num_buckets: int
) -> pa.Table:
    """Return the distinct spans with a duplicate seed, bucketed so that equal windows are co-located."""
    words = Words(shard["text"] if duplicate_seeds.num_rows else shard["text"][:0])
    spans = _find_minimizer_spans(words, window_size)
    seeds = duplicate_seeds["seed"].to_numpy()
    is_hot = duplicate_seeds["is_hot"].to_numpy()
    cold_mask = np.isin(spans.seeds, seeds[~is_hot])
    hot_mask = np.isin(spans.seeds, seeds[is_hot])
    hot_starts = ranges(spans.firsts[hot_mask], spans.n_windows[hot_mask])
    keys = np.concatenate(
        [
            spans.seeds[cold_mask],
            words.passage_hashes(hot_starts, window_size).view(np.int64),
        ]
    )
    normalized = _normalize_words(words)
    texts = chain(
        normalized.passages(
            spans.firsts[cold_mask], spans.n_windows[cold_mask] + window_size - 1
        ),
        normalized.passages(hot_starts, window_size),
    )
    span_counts = Counter(zip((keys % num_buckets).tolist(), texts))
    return pa.table(
        {
            "bucket": pa.array([bucket for bucket, _ in span_counts], pa.int64()),
            "home": np.full(len(span_counts), shard["shard"][0].as_py()),
            "stretch": pa.array([text for _, text in span_counts], pa.binary()),
            "copies": pa.array(span_counts.values(), pa.int64()),
        }
    )


def _verify_duplicate_passages(bucket: pa.Table, window_size: int) -> pa.Table:
    """Return the maximal runs of duplicate windows in each span, once per source shard."""
    encoded_spans = bucket["stretch"].combine_chunks().dictionary_encode()
    span_ids = encoded_spans.indices.to_numpy().astype(np.int64)
    words = Words(encoded_spans.dictionary)
    window_starts = words.windows(window_size)
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[window_starts] = (
        np.bincount(span_ids, bucket["copies"].to_numpy())[words.text_of(window_starts)]
        > 1
    )
    _, hash_ids, hash_counts = np.unique(
        words.passage_hashes(window_starts, window_size),
        return_inverse=True,
        return_counts=True,
    )
    candidates = window_starts[hash_counts[hash_ids] > 1]
    text_ids = (
        pa.array(words.passages(candidates, window_size), pa.binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate[candidates] |= np.bincount(text_ids)[text_ids] > 1
    run_starts, run_ends = find_true_runs(is_duplicate)
    passages = pa.array(
        words.passages(run_starts, run_ends - run_starts + window_size - 1), pa.binary()
    )
    counts = np.bincount(
        words.text_of(run_starts), minlength=len(encoded_spans.dictionary)
    )
    indices = ranges(counts_to_offsets(counts)[span_ids], counts[span_ids])
    return pa.table(
        {
            "home": np.repeat(bucket["home"].to_numpy(), counts[span_ids]),
            "passage": passages.take(indices),
        }
    )


def _remove_passages(shard: pa.Table, confirmed: pa.Table) -> pa.Table:
    words = Words(shard["text"])
    removal_mask = _build_passage_mask(
        _normalize_words(words), pc.unique(confirmed["passage"])
    )
    n_removed = np.diff(counts_to_offsets(removal_mask)[words.offsets])
    texts = shard["text"].to_numpy().copy()
    spans = [[] for _ in range(shard.num_rows)]
    for row in np.flatnonzero(n_removed):
        doc_slice = slice(words.offsets[row], words.offsets[row + 1])
        run_starts, run_ends = find_true_runs(removal_mask[doc_slice])
        byte_offsets = np.append(
            words.starts[doc_slice], words.text_starts[row + 1] - 1
        )
        retained_ranges = zip(
            [words.text_starts[row], *byte_offsets[run_ends]],
            [*byte_offsets[run_starts], byte_offsets[-1]],
        )
        texts[row] = b"".join(words.data[start:end] for start, end in retained_ranges)
        spans[row] = list(zip(run_starts.tolist(), (run_ends - run_starts).tolist()))
    columns = {name: shard[name] for name in shard.column_names}
    columns["text"] = pa.array(texts, pa.binary()).view(pa.string())
    return pa.table(
        {
            **columns,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _build_passage_mask(words: Words, passages: pa.Array) -> np.ndarray:
    """Return a mask of the ``words`` covered by any of ``passages``. The words must be single-spaced."""
    # Latin-1 maps each byte to one character, so match positions are byte offsets.
    text = words.data.decode("latin-1")
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    for start, end in slice_bounds(passages, _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages[start:end].to_numpy(zero_copy_only=False):
            automaton.add_word(passage.decode("latin-1"))
        automaton.make_automaton()
        last_bytes, lengths = (
            np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        first_words = np.searchsorted(words.starts, last_bytes + 1 - lengths)
        last_words = np.searchsorted(words.ends, last_bytes + 1)
        is_word_aligned = (words.starts[first_words] == last_bytes + 1 - lengths) & (
            words.ends[last_words] == last_bytes + 1
        )
        np.add.at(coverage_deltas, first_words[is_word_aligned], 1)
        np.add.at(coverage_deltas, last_words[is_word_aligned] + 1, -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _normalize_words(words: Words) -> Words:
    """Collapse whitespace and replace oversized words with digests that cannot collide with regular words."""
    if len(words) and (words.ends - words.starts).max() > _MAX_WORD_BYTES:
        texts = (
            words.data[start:end]
            for start, end in zip(words.text_starts, words.text_starts[1:])
        )
        shortened_texts = [
            _LONG_WORD_PATTERN.sub(
                lambda match: b"#" + hashlib.sha512(match[0]).hexdigest().encode(), text
            )
            for text in texts
        ]
        words = Words(pa.array(shortened_texts, pa.binary()))
    return words.single_spaced()
