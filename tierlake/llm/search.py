"""BM25 keyword search using term-at-a-time evaluation with exact top-k pruning.

The inverted index is a table of posting lists, partitioned by document into *segments* of a few
megabytes of text. Postings of very common terms are therefore spread across all tasks without skew, and
building the index needs no shuffle. A search reads only the posting lists of its terms. Documents can be
added and removed incrementally, without rereading the other texts.

Within a segment, query terms are processed rarest first. Each matching document gets an
*accumulator* for its partial score, until the upper bound on the remaining terms' contribution drops
below the current k-th best score. After that no new document can enter the top k, so the long posting
lists of common terms are only probed for the remaining candidates, whose scores are exact. This is the
*continue* strategy of Moffat and Zobel, "Self-indexing inverted files for fast text retrieval"
(1996), with the safe bound of Turtle and Flood, "Query evaluation: strategies and optimizations" (1995).

A *term* is a run of characters other than ASCII punctuation, whitespace and control characters, with
A to Z lowercased. Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.frames import create_local_df
from tierlake.llm.cluster import compute_corpus_size, select_id_and_text
from tierlake.llm.words import rebatch_by_size, counts_to_offsets, find_true_runs
from tierlake.operators.narrowing import KeyFilter
from tierlake.scratch import materialize, materialized, create_scratch_dir
from tierlake.tasks import distribute_package

TERM_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

SEGMENT_BYTES = 8 << 20

# Queries are broadcast in blocks of about this much text, and each block needs one pass over the index.
QUERY_BLOCK_BYTES = 1 << 20

# Each segment has a sentinel posting list for the empty term, whose counts are the document lengths.
# Only that row stores ``doc_ids``; the ``places`` of every posting list are indices into that array.
_ALL_DOCS_TERM = ""
_INDEX_SCHEMA = (
    "segment bigint, term string, documents bigint, occurrences bigint, "
    "places array<int>, counts array<int>, doc_ids array<bigint>"
)
_HITS_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"

_NORMALIZATION_TABLE = re.sub(
    TERM_CHAR_PATTERN.replace("^", "").encode(), b" ", bytes(range(256)).lower()
)
_NUM_SALTS = 256


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 in tenths and b in hundredths. A score is the sum of ``weight * impact``."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return the inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization term for ``impact``. Uses Python integers to avoid overflow."""
        relative_lengths = [
            self.b_percent * length * num_docs // total_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    def impact(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


class PostingList(NamedTuple):
    """A term's ascending document indices (``places``), their ``impacts``, and the maximum impact (``greatest``)."""

    places: np.ndarray
    impacts: np.ndarray
    greatest: int


class _QueryBlock(NamedTuple):
    """A block of queries, each as (term id, weight) pairs ordered rarest first, plus corpus totals."""

    queries: list[list[tuple[int, int]]]
    documents: int
    occurrences: int


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the inverted index and materialize it in scratch space. Save the result to reuse it later.

    Rows with a null id, null text or no terms are excluded from the index and its statistics.
    Long texts are not truncated. Duplicate rows are indexed as separate documents. Empty input
    gives an empty index. Other columns are ignored.
    """
    distribute_package(docs.sparkSession)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            rebatch_by_size(batches, segment_bytes), first_segment_id
        ):
            yield from _build_segment_index(segment_id, batch)

    return materialize(
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(index_partition, _INDEX_SCHEMA)
    )


def merge_indexes(base_index: DataFrame, new_index: DataFrame) -> DataFrame:
    """Merge two indexes into one that ranks as if all documents had been indexed together.

    A plain union would produce colliding segment ids. No posting lists are shuffled.
    A document present in both counts twice; to replace one, remove it from ``base_index`` first.
    """
    partition_id = F.shiftright("segment", 32)
    local_id = F.col("segment").bitwiseAND((1 << 32) - 1)
    (max_segment_id,), (max_partition_id,) = (
        base_index.agg(F.max("segment")).first(),
        new_index.agg(F.max(partition_id)).first(),
    )
    # Keep the new segment ids compact so that repeated merges do not overflow.
    new_segment_id = (
        (max_segment_id or 0)
        + 1
        + local_id * ((max_partition_id or 0) + 1)
        + partition_id
    )
    return base_index.unionByName(new_index.withColumn("segment", new_segment_id))


def remove_documents(index: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Remove the documents whose ``doc_id`` is in ``deletes_df`` from the index and its statistics.

    Only the posting lists of affected segments, plus a few false positives, are shuffled.
    Null, unknown and duplicate ids are tolerated. All documents sharing a deleted id are removed.
    """
    distribute_package(index.sparkSession)
    indexed_docs = index.filter(F.col("term") == _ALL_DOCS_TERM).select(
        "segment", F.posexplode("doc_ids").alias("place", "doc_id")
    )
    matched_docs = indexed_docs.join(
        deletes_df.select(F.col("doc_id").cast("bigint")).distinct(),
        "doc_id",
        "left_semi",
    )
    with materialized(matched_docs.select("segment", "place")) as doc_indices_df:
        segment_filter = KeyFilter(
            materialize(doc_indices_df.select("segment").distinct()), ["segment"]
        )
        cogrouped = (
            segment_filter.apply(index)
            .groupBy("segment")
            .cogroup(doc_indices_df.groupBy("segment"))
        )
        return segment_filter.others(index).unionByName(
            materialize(cogrouped.applyInArrow(_remove_postings, _INDEX_SCHEMA))
        )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scorer: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, and ties are broken by ascending ``doc_id``. A repeated query term
    counts once per occurrence. Queries with null or empty text return no rows. Queries with duplicate or
    null ids are evaluated independently. Empty inputs return no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.sparkSession
    distribute_package(spark)
    columns = F.col("item_id").cast("bigint"), F.col("text").cast("string")
    hashed_queries = materialize(
        queries.select(
            *columns, F.xxhash64(F.monotonically_increasing_id()).alias("draw")
        )
    )
    num_blocks = compute_corpus_size(hashed_queries).shards(block_bytes, at_least=1)
    output_dir = create_scratch_dir(spark, "hits")
    for block_id in range(num_blocks):
        block_queries = hashed_queries.filter(
            F.pmod("draw", F.lit(num_blocks)) == block_id
        ).toArrow()
        _search_block(index, block_queries, k, scorer).write.mode("append").parquet(
            output_dir
        )
    return spark.read.schema(_HITS_SCHEMA).parquet(output_dir)


def tokenize_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the terms of all texts as one flat array, and the term count of each text."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(
        b" ".join(encoded_texts).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_term = data != ord(" ")
    starts, ends = find_true_runs(in_term)
    buffers = map(pa.py_buffer, (counts_to_offsets(ends - starts), data[in_term]))
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in encoded_texts]))
    terms = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    return terms, np.diff(np.searchsorted(starts, text_starts))


def accumulate_scores(
    terms: Sequence[tuple[PostingList, int]],
    num_docs: int,
    k: int,
    top_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices and exact scores of the candidates for the top ``k``.

    ``terms`` holds (posting list, positive weight) pairs in processing order. ``top_scores``
    holds final scores from other segments, which set the initial pruning threshold.
    """
    max_remaining = sum(postings.greatest * weight for postings, weight in terms)
    accumulators = np.zeros(num_docs, np.int64)
    threshold = _kth_largest_score(top_scores, k)
    term_idx = 0
    # A document that ties with the threshold can still enter the top k through the id tie-break.
    while term_idx < len(terms) and max_remaining >= threshold:
        postings, weight = terms[term_idx]
        accumulators[postings.places] += postings.impacts * weight
        max_remaining = max_remaining - postings.greatest * weight
        term_idx = term_idx + 1
        threshold = max(
            threshold,
            _kth_largest_score(
                np.concatenate([top_scores, accumulators[accumulators > threshold]]), k
            ),
        )
    candidates = np.flatnonzero(accumulators >= max(threshold - max_remaining, 1))
    scores = accumulators[candidates]
    for postings, weight in terms[term_idx:]:
        if not len(candidates):
            break
        positions = np.minimum(
            np.searchsorted(postings.places, candidates), len(postings.places) - 1
        )
        scores += (
            (postings.places[positions] == candidates)
            * postings.impacts[positions]
            * weight
        )
        max_remaining -= postings.greatest * weight
        can_reach_threshold = scores + max_remaining >= threshold
        candidates = candidates[can_reach_threshold]
        scores = scores[can_reach_threshold]
    return candidates, scores


def _kth_largest_score(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _build_segment_index(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    terms, doc_lengths = tokenize_texts(batch["text"])
    doc_ids = batch["doc_id"].filter(doc_lengths > 0)
    doc_lengths = doc_lengths[doc_lengths > 0]
    if not len(doc_lengths):
        return
    doc_indices = np.arange(len(doc_lengths))
    yield _to_postings_batch(
        segment_id,
        pa.array([_ALL_DOCS_TERM]),
        np.array([len(doc_indices)]),
        doc_indices,
        doc_lengths,
        doc_ids,
    )
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(
        doc_indices
    ) + np.repeat(doc_indices, doc_lengths)
    posting_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    term_ids, posting_doc_indices = np.divmod(posting_keys, len(doc_indices))
    yield _to_postings_batch(
        segment_id,
        terms.dictionary.cast(pa.string()),
        np.bincount(term_ids),
        posting_doc_indices,
        term_freqs,
        None,
    )


def _to_postings_batch(
    segment_id: int,
    terms: pa.Array,
    doc_freqs: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
    doc_ids: pa.Array | None,
) -> pa.RecordBatch:
    offsets = counts_to_offsets(doc_freqs).astype(np.int32)
    null_doc_ids = pa.nulls(len(terms), pa.list_(pa.int64()))
    columns = {
        "segment": np.full(len(terms), segment_id),
        "term": terms,
        "documents": doc_freqs,
        "occurrences": np.add.reduceat(term_freqs, offsets[:-1]),
        "places": pa.ListArray.from_arrays(offsets, doc_indices.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, term_freqs.astype(np.int32)),
        "doc_ids": (
            null_doc_ids
            if doc_ids is None
            else pa.ListArray.from_arrays(offsets, doc_ids)
        ),
    }
    return pa.record_batch(columns)


def _remove_postings(lists: pa.Table, leaving: pa.Table) -> pa.Table:
    """Remove the documents in ``leaving`` from one segment's posting lists and compact the remaining indices."""
    lists = lists.sort_by("term")
    segment_id = lists["segment"][0].as_py()
    terms = lists["term"].combine_chunks()
    doc_indices, term_freqs, doc_ids = (
        pc.list_flatten(lists[name]).to_numpy()
        for name in ("places", "counts", "doc_ids")
    )
    keep_doc = np.isin(
        np.arange(len(doc_ids)), leaving["place"].to_numpy(), invert=True
    )
    keep_posting = keep_doc[doc_indices]
    doc_freqs = np.diff(
        counts_to_offsets(keep_posting)[
            counts_to_offsets(lists["documents"].to_numpy())
        ]
    )
    doc_indices = counts_to_offsets(keep_doc)[doc_indices[keep_posting]]
    term_freqs = term_freqs[keep_posting]
    num_docs = doc_freqs[0]
    terms = terms.filter(doc_freqs > 0)
    doc_freqs = doc_freqs[doc_freqs > 0]
    all_docs_batch = _to_postings_batch(
        segment_id,
        terms[:1],
        doc_freqs[:1],
        doc_indices[:num_docs],
        term_freqs[:num_docs],
        pa.array(doc_ids[keep_doc]),
    )
    return pa.Table.from_batches(
        [
            all_docs_batch,
            _to_postings_batch(
                segment_id,
                terms[1:],
                doc_freqs[1:],
                doc_indices[num_docs:],
                term_freqs[num_docs:],
                None,
            ),
        ]
    )


def _search_block(
    index: DataFrame, queries: pa.Table, k: int, scorer: Bm25
) -> DataFrame:
    spark = index.sparkSession
    terms, query_lengths = tokenize_texts(queries["text"])
    vocab_df = create_local_df(
        spark,
        enumerate([_ALL_DOCS_TERM, *terms.dictionary.to_pylist()], -1),
        "number int, term string",
    )
    postings_df = index.join(F.broadcast(vocab_df), "term")
    query_term_ids = np.split(
        terms.indices.to_numpy(), counts_to_offsets(query_lengths)[1:-1]
    )
    broadcast_block = spark.sparkContext.broadcast(
        _compute_query_weights(query_term_ids, postings_df, scorer)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _search_top_k(_iter_segments(batches), broadcast_block.value, k, scorer)

    partitioned_df = postings_df.select(
        "segment", "number", "places", "counts", "doc_ids"
    ).repartition("segment")
    sorted_df = partitioned_df.sortWithinPartitions("segment", "number")
    hits_df = sorted_df.mapInArrow(
        search_partition, "item int, doc_id bigint, score bigint"
    )
    # Each task emits a local top k. Reduce those per salt first, so no single task receives all of a query's hits.
    hits_df = hits_df.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALTS))
    )
    for partition_cols in (["item", "lane"], ["item"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), "doc_id"
        )
        hits_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    item_ids_df = create_local_df(
        spark, enumerate(queries["item_id"].to_pylist()), "item int, item_id bigint"
    )
    return hits_df.join(F.broadcast(item_ids_df), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _compute_query_weights(
    query_term_ids: Sequence[np.ndarray], lists: DataFrame, scorer: Bm25
) -> _QueryBlock:
    """Weight and sort each query's terms by global document frequency. Collects one row per term to the driver."""
    term_stats = (
        lists.groupBy("number").agg(F.sum("documents"), F.sum("occurrences")).collect()
    )
    doc_freqs = {term_id: doc_freq for term_id, doc_freq, _ in term_stats}
    num_docs, total_terms = next(
        (row[1:] for row in term_stats if row.number < 0), (0, 0)
    )
    weights = {
        term_id: scorer.weight(doc_freq, num_docs)
        for term_id, doc_freq in doc_freqs.items()
    }
    queries = []
    for term_ids in query_term_ids:
        term_freqs = Counter(
            term_id for term_id in term_ids.tolist() if weights.get(term_id)
        )
        queries.append(
            [
                (term_id, weights[term_id] * term_freqs[term_id])
                for term_id in sorted(term_freqs, key=doc_freqs.get)
            ]
        )
    return _QueryBlock(queries, num_docs, total_terms)


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table of posting lists per segment. The input must be sorted by segment."""
    slices = (
        (segment_id, batch.slice(start, count))
        for batch in batches
        for segment_id, start, count in zip(
            *np.unique(
                batch["segment"].to_numpy(), return_index=True, return_counts=True
            )
        )
    )
    for _, group in groupby(slices, itemgetter(0)):
        yield pa.Table.from_batches(map(itemgetter(1), group))


def _search_top_k(
    segments: Iterable[pa.Table], block: _QueryBlock, k: int, scorer: Bm25
) -> pa.RecordBatch:
    """Return each query's top ``k`` documents across the given segments."""
    empty = np.empty(0, np.int64)
    top_ids = [empty] * len(block.queries)
    top_scores = [empty] * len(block.queries)
    for segment in segments:
        doc_ids, posting_lists = _load_segment(segment, block, scorer)
        for query_idx, query in enumerate(block.queries):
            terms = [
                (posting_lists[term_id], weight)
                for term_id, weight in query
                if term_id in posting_lists
            ]
            doc_indices, scores = accumulate_scores(
                terms, len(doc_ids), k, top_scores[query_idx]
            )
            if len(doc_indices):
                ids = np.append(top_ids[query_idx], doc_ids[doc_indices])
                scores = np.append(top_scores[query_idx], scores)
                top_indices = np.lexsort((ids, -scores))[:k]
                top_ids[query_idx], top_scores[query_idx] = (
                    ids[top_indices],
                    scores[top_indices],
                )
    query_indices = np.repeat(
        np.arange(len(top_ids), dtype=np.int32), list(map(len, top_ids))
    )
    return pa.record_batch(
        {
            "item": query_indices,
            "doc_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    )


def _load_segment(
    segment: pa.Table, block: _QueryBlock, scorer: Bm25
) -> tuple[np.ndarray, dict[int, PostingList]]:
    """Return a segment's document ids and its posting lists by term id. The ``_ALL_DOCS_TERM`` row must be first."""
    doc_indices, term_freqs, doc_ids = (
        pc.list_flatten(segment[name]).to_numpy()
        for name in ("places", "counts", "doc_ids")
    )
    offsets = counts_to_offsets(pc.list_value_length(segment["places"]).to_numpy())
    length_norms = scorer.damping(
        term_freqs[: len(doc_ids)], block.documents, block.occurrences
    )
    impacts = scorer.impact(term_freqs, length_norms[doc_indices])
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    spans = zip(
        segment["number"].to_pylist(),
        offsets[:-1].tolist(),
        offsets[1:].tolist(),
        max_impacts,
    )
    return doc_ids, {
        term_id: PostingList(doc_indices[start:end], impacts[start:end], max_impact)
        for term_id, start, end, max_impact in spans
    }
