"""Tests for sequence packing: bin-packing plans against lower bounds, and exact token round trips."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_reference_encoder,
    get_tokenizer_path,
)
from tests.support import create_df, sort_rows, rows_of
from tierlake.llm.packing import (
    NUM_SIZE_GROUPS,
    SMALL_ITEM_RATIO,
    pack_documents,
    assign_chunks_to_sequences,
)
from tierlake.llm.packing_plan import plan_bins, round_up_in_groups

TOKENIZER = "byte_bpe_50k.json"


def count_bins(histogram, capacity, num_groups=NUM_SIZE_GROUPS):
    bins = plan_bins(histogram, capacity, num_groups, SMALL_ITEM_RATIO)
    packed_counts = Counter()
    for count, lengths in bins:
        assert count > 0 and 0 < sum(lengths) <= capacity
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == Counter(histogram)
    return sum(count for count, _ in bins)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9)), st.integers(1, 30))
def test_every_item_is_packed_once_and_no_bin_overflows(histogram, num_groups):
    count_bins(histogram, 64, num_groups)


def test_groups_have_equal_cardinality_and_round_up():
    groups = round_up_in_groups({9: 1, 8: 3, 5: 1, 4: 1}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 1)],
        8: [(8, 2)],
        5: [(5, 1), (4, 1)],
    }


def test_finds_optimum_where_best_fit_decreasing_is_suboptimal():
    assert count_bins({510: 600, 270: 600, 260: 600, 230: 1200}, 1000) == 900


@pytest.mark.parametrize("scale", [1, 10**7])
def test_realistic_lengths_pack_near_lower_bound_at_any_scale(scale):
    lengths = np.random.default_rng(0).lognormal(6.2, 1, 50_000).astype(int) % 1024 + 1
    histogram = {
        length: count * scale for length, count in Counter(lengths.tolist()).items()
    }
    assert count_bins(histogram, 1024) <= 1.005 * math.ceil(
        lengths.sum() * scale / 1024
    )


def test_packed_sequences_round_trip_edge_case_documents(spark):
    rows = make_edge_case_rows()
    encode = make_reference_encoder(TOKENIZER, 2)
    sequences = pack_documents(
        documents(spark, rows), get_tokenizer_path(TOKENIZER), 2, 128
    ).collect()
    actual = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(token_ids) == sequence.length == sum(sequence.lengths) <= 128
        chunks = np.split(token_ids, np.cumsum(sequence.lengths)[:-1])
        actual += [
            (doc_id, start, chunk.tolist())
            for doc_id, start, chunk in zip(sequence.doc_ids, sequence.starts, chunks)
        ]
    expected = []
    for doc_id, text, _ in rows:
        token_ids = encode(text)
        expected += [
            (doc_id, max(end - 128, 0), token_ids[max(end - 128, 0) : end])
            for end in range(len(token_ids), 0, -128)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_equal_length_chunks_get_contiguous_offsets_and_preserve_columns(spark):
    rows = [(n, 0, [3, 3, 3, 7, 10][n % 5], "r", "l") for n in range(500)]
    schema = "doc_id bigint, piece int, length bigint, rank string, lane string"
    assignments = [
        rows_of(
            assign_chunks_to_sequences(create_df(spark, rows, schema, partitions), 10)
        )
        for partitions in (1, 5)
    ]
    assert assignments[0] == assignments[1] and sort_rows(
        row[:5] for row in assignments[0]
    ) == sort_rows(rows)
    sequence_lengths = Counter()
    for _, _, length, _, _, sequence_id, offset in sorted(
        assignments[0], key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 10 and len(sequence_lengths) == 267
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(create_df(spark, rows, schema), 9)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(TOKENIZER), 2).count()
        == 0
    )
