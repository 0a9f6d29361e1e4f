"""Pack documents into training sequences with little padding and no unnecessary splits.

Only the histogram of chunk lengths is collected to the driver. ``packing_plan`` turns it into bins, each
length gets a numbered list of slots in those bins, and the n-th chunk of a length takes the n-th slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.frames import create_local_df
from tierlake.llm.cluster import (
    broadcast_if_small,
    select_id_and_text,
    unique_column_name,
    with_running_total,
)
from tierlake.llm.packing_plan import BinGroup, plan_bins
from tierlake.llm.tokens import Encoding
from tierlake.llm.words import rebatch_by_size, counts_to_offsets, ranges
from tierlake.scratch import materialize

SEQUENCE_LENGTH = 1024
NUM_SIZE_GROUPS = 200
SMALL_ITEM_RATIO = 1 / 8

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, offset bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (binary: little-endian unsigned 32-bit integers). Only a document's first chunk can be
    shorter than ``capacity``. A null or empty text yields just ``end_id``. Duplicate rows and rows with a
    null id are treated as separate documents. Other columns are ignored.
    """
    encoding = Encoding.load(docs.sparkSession, tokenizer, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            token_ids, token_counts = encoding.encode(batch["text"])
            n_chunks = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), n_chunks)
            chunk_indices = ranges(np.zeros_like(token_counts), n_chunks)
            ends = (
                token_counts[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            chunks = np.split(token_ids.astype("<u4"), counts_to_offsets(lengths)[1:-1])
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": pa.array(
                    [chunk.tobytes() for chunk in chunks], pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def assign_chunks_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    n_groups: int = NUM_SIZE_GROUPS,
    small_item_ratio: float = SMALL_ITEM_RATIO,
) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

    A larger ``n_groups`` reduces rounding but takes longer to plan. Chunks up to ``small_item_ratio`` of the
    capacity only fill gaps. Chunks of equal length are ordered by a hash of their ids, so the result is
    deterministic. Other columns pass through, and empty input gives empty output. A length that is
    null or outside 1 to ``capacity`` raises ``ValueError``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slot_rows = _build_slot_rows(
        plan_bins(histogram, capacity, n_groups, small_item_ratio)
    )

    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")]
    ranked = with_running_total(
        pieces, sum(histogram.values()), "length", order, F.lit(1), rank_col
    )
    slots = create_local_df(pieces.sparkSession, slot_rows, _SLOT_SCHEMA).select(
        F.struct("*").alias(slot_col)
    )
    slot = F.col(slot_col)
    relative_rank = F.col(rank_col) - slot["first_rank"]
    join_condition = (
        (F.col("length") == slot["length"])
        & (relative_rank >= 0)
        & (F.col(rank_col) < slot["end_rank"])
    )
    placement = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", relative_rank, slot["per_sequence"]),
        "offset": slot["offset"]
        + relative_rank % slot["per_sequence"] * F.col("length"),
    }
    return (
        ranked.join(broadcast_if_small(slots, len(slot_rows)), join_condition)
        .withColumns(placement)
        .drop(rank_col, slot_col)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    **options,
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, ``length``, ``token_ids``, and the per-chunk
    arrays ``doc_ids``, ``starts`` (within the document) and ``lengths``.

    See ``tokenize_and_chunk`` for edge cases and ``assign_chunks_to_sequences`` for ``options``.
    """
    assigned = assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer, end_id, capacity), capacity, **options
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    chunks = F.col("pieces")
    # A sequence has few chunks, each from a different task, so map-side aggregation would gain nothing.
    return (
        assigned.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                chunks["token_ids"],
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("token_ids"),
            chunks["doc_id"].alias("doc_ids"),
            chunks["start"].alias("starts"),
            chunks["length"].alias("lengths"),
        )
    )


def _build_slot_rows(bins: Sequence[BinGroup]) -> list[tuple[int, ...]]:
    """Build ``_SLOT_SCHEMA`` rows, each mapping a rank range of equal-length chunks to sequences and offsets."""
    slot_rows = []
    next_rank = Counter()
    sequence_id = 0
    for count, lengths in bins:
        offset = 0
        for length, group in groupby(sorted(lengths, reverse=True)):
            per_sequence = len(list(group))
            slot_rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * per_sequence,
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += count * per_sequence
            offset += per_sequence * length
        sequence_id += count
    return slot_rows
