"""Near-duplicate document clustering with bottom-k sketches and exact Jaccard similarity.

A document's *sketch* is the k smallest hashes of its shingles, all from one hash function.

1. Documents with identical shingle sets are linked immediately, and only the smallest id continues.
2. Similar documents share most of their sketches, hence one of their rarest values. Only those
   values enter the inverted index, which keeps common phrases from generating candidates.
3. Posting lists with the same smallest id (the *leader*) form a *candidate group*, which is compared in
   *tiles* of bounded size: the sketch of the union estimates each similarity, and the full sets verify it.
4. A multi-tile candidate group is usually one connected component by then. A document that is still
   outside it, and has too few unique shingles to be pruned, is a *stray*: a templated page, for example.
   Sketches cannot distinguish these, so they are compared with the whole group in much larger tiles, where
   an inverted index of differences from the common template gives exact overlaps, so no edge is missed.
5. When strays span many tiles, they are compared in progressively wider passes. A document that joins
   the largest component is no longer queried, so the work is roughly linear for a well-connected group.
   Only documents that remain outside it are compared with all others.

Candidate pairs are never materialized as rows: a tile skips documents that it has already connected,
and returns at most one edge per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.cluster import (
    broadcast_if_small,
    select_id_and_text,
    unique_column_name,
)
from tierlake.llm.words import Words, rebatch_by_size, counts_to_offsets, ranges
from tierlake.operators.components import EDGES_PER_CHUNK, collapse_to_stars
from tierlake.scratch import materialize, materialized
from tierlake.tasks import distribute_package

TILE_DOCUMENTS = 256

# Approximate shingle count on each side of a stray tile. Each document counts as at least _LEAST_SHINGLES.
STRAY_TILE_SHINGLES = 1 << 20
_LEAST_SHINGLES = 256

# Number of blocks each stray block is compared with in the first pass, and the growth factor for later passes.
_WIDENING = 4

_NO_VALUE = np.iinfo(np.int64).max

# Materializes a DataFrame in scratch storage until clustering finishes. Joins can then broadcast it
# if it is small, and otherwise rely on adaptive query execution to split skewed keys.
PersistFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and shingles are stored as 64-bit hashes. A text shorter than ``width`` words
    is one shingle. Sketches of ``k`` values miss a given match with a probability of at most ``miss_rate``.
    """

    width: int = 5
    threshold: float = 0.8
    k: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.width < 1 or self.k < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and k must be positive, and the threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words(texts, lower=True)
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.width + 1, 1), 0
        )
        widths = np.repeat(np.minimum(words.counts, self.width), counts)
        hashes = words.passage_hashes(ranges(words.offsets[:-1], counts), widths).view(
            np.int64
        )
        return [
            _deduplicate_sorted(part)
            for part in np.split(hashes, counts_to_offsets(counts)[1:-1])
        ]

    def least_overlap(self, union_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size that meets the threshold for a given union size."""
        return -(-union_size * self._fraction.numerator // self._fraction.denominator)

    def least_shared(self, retained: np.ndarray) -> np.ndarray:
        """Return how many of the ``retained`` smallest hashes of their union two documents must share."""
        return np.minimum(self.least_overlap(retained), self._least_of_k)

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _least_of_k(self) -> int:
        k, p = self.k, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            sum(probability <= self.miss_rate for probability in binomial_cdf), 1
        )


class _TileMember(NamedTuple):
    """A document in a tile. ``asks`` marks a query document, which is compared with all outside its ``component``."""

    tile: tuple[int, int, int]
    doc_id: int
    component: int
    asks: bool
    shingles: np.ndarray


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = TILE_DOCUMENTS,
    stray_tile_shingles: int = STRAY_TILE_SHINGLES,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document
    with that id. Tile and chunk sizes affect performance only, never the result.

    A null text, or one without words, has no shingles and no edges. Long texts are not truncated.
    Rows with the same id form one document, with the edges of all its texts. A row with a null id has
    no edges and no component, and is kept. Empty input gives empty output. Other columns are ignored.
    """
    distribute_package(docs.sparkSession)
    docs = select_id_and_text(docs)
    with ExitStack() as stack:

        def persist(rows: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(rows))

        sketches = persist(_compute_sketches(docs, similarity))
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = persist(
            _assign_leaders(eligible.select("doc_id", "digest"), "digest", persist)
        )
        deduplicated = eligible.join(
            _count_and_maybe_broadcast(exact_duplicates.drop("leader")),
            ["doc_id", "digest"],
            "left_anti",
        )
        members = _build_candidate_groups(deduplicated, tile_documents, persist)

        candidate_ids = members.select(
            F.explode(F.array("leader", "doc_id")).alias("doc_id")
        )
        candidate_docs = docs.join(
            _count_and_maybe_broadcast(candidate_ids), "doc_id", "left_semi"
        )
        texts = persist(
            candidate_docs.groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
        )
        edges = _find_links_in_tiles(
            _build_intra_block_tiles(members), texts, similarity, _find_edges_by_sketch
        )
        stars = collapse_to_stars(
            edges.union(exact_duplicates.select("doc_id", "leader")), edges_per_chunk
        )

        pending = members.filter("blocks > 1")
        if not pending.isEmpty():
            pending = pending.join(
                _count_and_maybe_broadcast(
                    persist(_find_unmatchable_documents(pending, texts, similarity))
                ),
                "doc_id",
                "left_anti",
            )
            reach = _WIDENING
            while pending is not None:
                tile_members, pending = _stray_tiles(
                    persist(_with_component(pending, stars)),
                    stray_tile_shingles,
                    reach,
                    persist,
                )
                edges = _find_links_in_tiles(
                    tile_members, texts, similarity, _find_edges_by_template_diff
                )
                stars, reach = (
                    collapse_to_stars(stars.union(edges), edges_per_chunk),
                    reach * _WIDENING,
                )

        clustered = _with_component(sketches.select("doc_id", "n_shingles"), stars)
        result = clustered.withColumn("kept", _id().eqNullSafe(F.col("component")))
        return materialize(result.withColumnRenamed("component", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id are deduplicated by keeping the lexicographically smallest text.
    """
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    status_by_id = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicate_ids = materialize(status_by_id.filter("NOT kept OR copies > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_key = unique_column_name(docs, "listed_id")
        return docs.join(
            _count_and_maybe_broadcast(ids.select(_id().alias(join_key))),
            _id() == F.col(join_key),
            how,
        )

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    min_text_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi")
        .groupBy(_id().alias("id"))
        .agg(min_text_row)
        .select("row.*")
    )


def _id() -> Column:
    return F.col("doc_id")


def _count_and_maybe_broadcast(materialized_df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialized_df, materialized_df.count())


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(values[1:] != values[:-1], True)] if len(values) else values


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                    pa.binary(),
                ),
                "sketch": pa.array(
                    [shingles[: similarity.k] for shingles in shingle_sets],
                    pa.list_(pa.int64()),
                ),
                "needed": similarity.least_shared(
                    np.minimum(sizes, similarity.k)
                ).astype(np.int32),
            }
            yield pa.record_batch(columns)

    return docs.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, needed int",
    )


def _assign_leaders(rows: DataFrame, key: str, keep: PersistFn) -> DataFrame:
    """Add the smallest id per ``key`` as ``leader`` and return only the non-leader rows."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = keep(groups.filter("leader < last").drop("last"))
    return rows.join(_count_and_maybe_broadcast(leaders), key).filter(
        "doc_id <> leader"
    )


def _build_candidate_groups(
    sketches: DataFrame, tile_documents: int, keep: PersistFn
) -> DataFrame:
    """Return ``leader``, ``doc_id``, ``n_shingles``, ``block`` and ``blocks``. Matching documents share a leader.

    Uses prefix filtering: sketches sharing ``needed`` values still share one after each drops its ``needed - 1`` most frequent.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", "needed", F.explode("sketch").alias("value")
    )
    shared_values = keep(postings.groupBy("value").count().filter("count > 1"))
    ranked = (
        postings.join(shared_values, "value")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "value"))).alias("by_rarity"),
            F.min("needed").alias("needed"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )
    prefix = F.slice(
        "by_rarity", 1, F.greatest(F.size("by_rarity") - F.col("needed") + 1, F.lit(0))
    )
    prefix_postings = keep(
        ranked.select("doc_id", "n_shingles", F.explode(prefix["value"]).alias("value"))
    )
    members = keep(
        _assign_leaders(prefix_postings, "value", keep)
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.count("*") / tile_documents).alias("blocks")
    )
    with_block_counts = members.join(
        _count_and_maybe_broadcast(keep(block_counts.filter("blocks > 1"))),
        "leader",
        "left",
    ).fillna(1, "blocks")
    return with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("leader", "doc_id"), "blocks")
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, adding the leader to each and marking every member as a query document."""
    leaders = members.select(
        "leader", "block", F.col("leader").alias("doc_id")
    ).distinct()
    tile_members = members.select("leader", "block", "doc_id").union(leaders)
    return tile_members.withColumns(
        {"turn": F.lit(0), "component": _id(), "asks": F.lit(True)}
    )


def _with_component(rows: DataFrame, stars: DataFrame) -> DataFrame:
    joined = rows.join(
        _count_and_maybe_broadcast(stars), _id() == F.col("node"), "left"
    )
    return joined.withColumn("component", F.coalesce("parent", "doc_id")).drop(
        "node", "parent"
    )


def _find_unmatchable_documents(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find candidates with too many unique shingles to match any other, such as pages sharing only boilerplate."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            max_unique = sizes - similarity.least_overlap(sizes)
            doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            columns = [
                batch["doc_id"].take(doc_indices),
                max_unique[doc_indices],
                np.concatenate(shingle_sets),
            ]
            yield pa.record_batch(columns, ["doc_id", "spare", "shingle"])

    candidate_texts = texts.join(
        _count_and_maybe_broadcast(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    # Never prune an id with multiple texts: even if one is unmatchable, another may still match.
    exploded = candidate_texts.select(
        F.when(F.size("texts") == 1, _id()).alias("doc_id"),
        F.explode("texts").alias("text"),
    )
    shingles = exploded.mapInArrow(
        explode_shingles, "doc_id bigint, spare bigint, shingle bigint"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("doc_id", "spare"))
    )
    return (
        shingle_counts.filter("n = 1")
        .groupBy("doc_id", "spare")
        .count()
        .filter("count > spare")
        .select("doc_id")
    )


def _stray_tiles(
    members: DataFrame, tile_shingles: int, reach: int, keep: PersistFn
) -> tuple[DataFrame, DataFrame | None]:
    """Return the tile assignments for one pass, and the members of groups that need a wider pass, if any.

    Documents outside their group's largest component are hashed into ``turns`` blocks, and those inside
    into another ``blocks`` blocks. Each tile pairs a query block with a target block.
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(_LEAST_SHINGLES))).alias("weight")
    block_counts = (
        members.groupBy("leader", "component")
        .agg(weight)
        .groupBy("leader")
        .agg(
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("turns"),
            F.ceil(F.max("weight") / tile_shingles).alias("blocks"),
        )
    )
    block_counts = keep(
        block_counts.filter("turns > 0").withColumn(
            "is_last", F.expr(f"turns div 2 <= {reach}")
        )
    )
    n_groups, n_unfinished = block_counts.selectExpr(
        "count(*)", "count_if(NOT is_last)"
    ).first()
    unresolved = members.drop("block", "blocks").join(
        broadcast_if_small(block_counts, n_groups), "leader"
    )
    hash_expr = f"xxhash64(leader, doc_id, {reach})"
    side_expr = f"IF(component = largest, turns + pmod({hash_expr}, blocks), pmod({hash_expr}, turns)) AS side"
    sides = _schedule_block_comparisons(block_counts, reach).withColumn(
        "side", F.explode(F.array("turn", "block"))
    )
    # Force a sort-merge join, or Spark may broadcast the tiles based on their small pre-explode size estimate.
    tile_members = unresolved.selectExpr(
        "leader", "doc_id", "component", side_expr
    ).join(sides.hint("merge"), ["leader", "side"])
    pending = unresolved.filter("NOT is_last").select("leader", "doc_id", "n_shingles")
    return tile_members.withColumn("asks", F.col("side") == F.col("turn")), (
        pending if n_unfinished else None
    )


def _schedule_block_comparisons(block_counts: DataFrame, reach: int) -> DataFrame:
    """Pair each query block (``turn``) with the next stray blocks in a ring and some blocks of the largest component.

    In a candidate group's last pass, every pair of blocks is compared once, unless both belong to that component.
    """
    ring_offsets = f"filter(sequence(0, least(turns div 2, {reach})), n -> n > 0 AND (2 * n < turns OR turn < n))"
    stray_blocks = f"transform({ring_offsets}, n -> (turn + n) % turns)"
    component_offsets = f"sequence(1, IF(is_last, blocks, least(blocks, {reach})))"
    component_blocks = (
        f"transform({component_offsets}, n -> turns + (turn * {reach} + n) % blocks)"
    )
    query_blocks = block_counts.selectExpr(
        "*", "explode(sequence(0, turns - 1)) AS turn"
    ).hint("rebalance")
    return query_blocks.selectExpr(
        "leader",
        "turn",
        f"explode(concat({stray_blocks}, {component_blocks})) AS block",
    )


def _find_links_in_tiles(
    seats: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    find_edges: Callable,
) -> DataFrame:
    """Run ``find_edges`` on each tile and return the edges, each from a ``node`` to a smaller ``parent``."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, tile in groupby(
            _iter_tile_members(batches, similarity), attrgetter("tile")
        ):
            edges.extend(find_edges(list(tile), similarity))
            if len(edges) > 100_000:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    tile_keys = ("leader", "block", "turn")
    with_text = seats.join(texts, "doc_id").select(
        *tile_keys, "doc_id", "component", "asks", F.explode("texts").alias("text")
    )
    by_tile = with_text.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "doc_id"
    )
    return by_tile.mapInArrow(process_tiles, "node bigint, parent bigint")


def _to_edge_batch(pairs: Sequence[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch(
        {"node": endpoints.max(axis=1), "parent": endpoints.min(axis=1)}
    )


def _iter_tile_members(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[_TileMember]:
    for batch in rebatch_by_size(batches):
        columns = batch.drop_columns("text").to_pydict()
        tiles = zip(columns["leader"], columns["block"], columns["turn"])
        shingle_sets = similarity.shingle_sets(batch["text"])
        yield from map(
            _TileMember,
            tiles,
            columns["doc_id"],
            columns["component"],
            columns["asks"],
            shingle_sets,
        )


def _find_edges_by_sketch(
    seats: Sequence[_TileMember], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges that connect a tile's query documents to their matches, prefiltering by sketch."""
    components = np.array([member.component for member in seats])
    sizes = np.array([len(member.shingles) for member in seats])
    min_overlaps = similarity.least_overlap(sizes)
    sketches = np.full((len(seats), similarity.k), _NO_VALUE)
    for row, member in zip(sketches, seats):
        row[: len(member.shingles)] = member.shingles[: similarity.k]
    is_pending = sizes > 0
    for i, member in enumerate(seats):
        if not (member.asks and is_pending[i]):
            continue
        is_pending[i] = False
        passes_size_filter = (sizes >= min_overlaps[i]) & (sizes[i] >= min_overlaps)
        candidates = np.flatnonzero(
            is_pending & (components != components[i]) & passes_size_filter
        )
        if len(candidates):
            candidates = candidates[
                _passes_sketch_filter(
                    member.shingles[: similarity.k], sketches[candidates], similarity
                )
            ]
        if not len(candidates):
            continue
        is_shared = _find(
            member.shingles, np.concatenate([seats[j].shingles for j in candidates])
        )[1]
        overlaps = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for j in candidates[
            overlaps
            >= similarity.least_overlap(sizes[i] + sizes[candidates] - overlaps)
        ]:
            if components[j] != components[i]:
                components[components == components[j]] = components[i]
                yield member.doc_id, seats[j].doc_id


def _find_edges_by_template_diff(
    seats: Sequence[_TileMember], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges for templated documents. Two sets have the same symmetric difference as their template diffs."""
    components = np.array([member.component for member in seats])
    sizes = np.array([len(member.shingles) for member in seats])
    doc_indices, diffs = _compute_template_diffs(seats, sizes)
    diff_counts = np.bincount(doc_indices, minlength=len(seats))
    posting_lengths = np.bincount(diffs)
    postings = doc_indices[np.argsort(diffs)]
    posting_offsets = counts_to_offsets(posting_lengths)
    for i, (member, query_diff) in enumerate(
        zip(seats, np.split(diffs, counts_to_offsets(diff_counts)[1:-1]))
    ):
        if not (
            member.asks
            and sizes[i]
            and (in_other_component := components != components[i]).any()
        ):
            continue
        shared_counts = np.bincount(
            postings[ranges(posting_offsets[query_diff], posting_lengths[query_diff])],
            minlength=len(seats),
        )
        distances = diff_counts[i] + diff_counts - 2 * shared_counts
        overlaps = (sizes[i] + sizes - distances) // 2
        matches = np.flatnonzero(
            in_other_component
            & (overlaps >= similarity.least_overlap(overlaps + distances))
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[i]
            yield from (
                (member.doc_id, seats[j].doc_id) for j in matches[first_indices]
            )


def _compute_template_diffs(
    seats: Sequence[_TileMember], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and shingle id of each difference from the majority template, sorted by document."""
    shingle_ids = (
        pa.array(np.concatenate([member.shingles for member in seats]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_indices = np.repeat(np.arange(len(seats), dtype=np.int32), sizes)
    is_majority = 2 * np.bincount(shingle_ids) > len(seats)
    template = np.flatnonzero(is_majority)
    in_template = is_majority[shingle_ids]
    is_missing = np.ones((len(seats), len(template)), bool)
    is_missing[
        doc_indices[in_template], (np.cumsum(is_majority) - 1)[shingle_ids[in_template]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    doc_indices = np.append(doc_indices[~in_template], missing_rows)
    shingle_ids = np.append(shingle_ids[~in_template], template[missing_cols])
    order = np.argsort(doc_indices, kind="stable")
    return doc_indices[order], shingle_ids[order]


def _passes_sketch_filter(
    sketch: np.ndarray, others: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return whether each row of ``others`` shares enough of the k smallest values of its union with ``sketch``."""
    positions, is_shared = _find(sketch, others)
    rank_in_union = (
        np.arange(similarity.k) + positions - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    retained = np.minimum(
        len(sketch) + (~is_shared & (others != _NO_VALUE)).sum(axis=1), similarity.k
    )
    return (is_shared & (rank_in_union < similarity.k)).sum(
        axis=1
    ) >= similarity.least_shared(retained)


def _find(ascending: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in the sorted array ``ascending``, and whether it is present."""
    positions = np.searchsorted(ascending, values)
    return positions, ascending.take(positions, mode="clip") == values
