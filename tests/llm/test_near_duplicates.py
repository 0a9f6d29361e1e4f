"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    documents,
    edited,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, create_df, sort_rows, rows_of
from tierlake.llm import near_duplicates
from tierlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_groups(rows, similarity):
    def extract_shingles(text):
        words = split_on_whitespace(lowercase_ascii(text))
        return {
            tuple(words[i : i + similarity.width])
            for i in range(max(len(words) - similarity.width + 1, 1))
            if words
        }

    shingle_sets = [(row[0], extract_shingles(row[1])) for row in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if len(a & b) >= Fraction(str(similarity.threshold)) * len(a | b):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Build a corpus with a near-threshold cluster, an edit chain, exact duplicates and pages sharing only boilerplate."""
    cluster = [edited(generate_text(1, 150), seed, seed % 7) for seed in range(70)]
    chain = [generate_text(2, 200)]
    for seed in range(12):
        chain.append(edited(chain[-1], seed, 3))
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(100 + seed // 2, 8 + seed)}"
        for seed in range(40)
    ]
    texts = [
        *cluster,
        *chain,
        *boilerplate,
        *[generate_text(4, 60)] * 9,
        generate_text(4, 60).upper(),
        *(generate_text(s, 90) for s in range(10, 30)),
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "tile"), [(SimilarityConfig(3, 0.85), 6), (SimilarityConfig(), 256)]
)
def test_groups_match_brute_force(spark, similarity, tile):
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), similarity, tile),
        brute_force_groups(rows, similarity),
    )


def test_finds_pairs_that_only_match_in_later_tiles(spark):
    # Near-duplicate pairs within a cluster whose other pairwise similarities are just below the threshold.
    variants = [edited(generate_text(1, 200), seed, 4) for seed in range(20)]
    rows = list(enumerate([*variants, *(f"{text} more" for text in variants)]))
    similarity = SimilarityConfig(3, 0.85)
    expected = brute_force_groups(rows, similarity)
    assert sum(row[3] for row in expected) > 10
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), similarity, 3), expected
    )


def generate_templated_pages(count):
    rng = random.Random(1)
    words = split_on_whitespace(generate_text(1, 150))
    for doc_id in range(count):
        words[9::20] = [f"field{i}is{rng.randrange(9)}" for i in range(8)]
        yield doc_id, " ".join(words)


def test_last_pass_compares_each_unmatched_block_with_every_other_block_once(spark):
    sizes = [
        (probe_blocks * 10 + other_blocks, probe_blocks, other_blocks, True)
        for probe_blocks in range(1, 10)
        for other_blocks in (1, 2, 7)
    ]
    schedule_df = near_duplicates._schedule_block_comparisons(
        create_df(
            spark, sizes, "leader long, turns long, blocks long, is_last boolean"
        ),
        4,
    )
    pairs_by_leader = (
        (leader, probe_blocks, combinations(range(probe_blocks + other_blocks), 2))
        for leader, probe_blocks, other_blocks, _ in sizes
    )
    expected = [
        (leader, low, high)
        for leader, probe_blocks, pairs in pairs_by_leader
        for low, high in pairs
        if low < probe_blocks
    ]
    assert_rows_equal(
        schedule_df.selectExpr("leader", "least(turn, block)", "greatest(turn, block)"),
        expected,
    )


def test_documents_matched_in_early_pass_stop_probing(spark, monkeypatch):
    rows = list(generate_templated_pages(1200))
    similarity = SimilarityConfig(3, 0.85)
    probe_counts = []
    original_stray_tiles = near_duplicates._stray_tiles

    def record_probe_count(*args):
        assignments_df, pending = original_stray_tiles(*args)
        probe_counts.append(
            assignments_df.filter("asks").select("doc_id").distinct().count()
        )
        return assignments_df, pending

    monkeypatch.setattr(near_duplicates, "_stray_tiles", record_probe_count)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), similarity, 2, 40 * 256),
        brute_force_groups(rows, similarity),
    )
    assert len(probe_counts) == 2 and probe_counts[1] < probe_counts[0] / 4


def test_groups_templated_pages_with_multiple_tiles_and_distributed_connected_components(
    spark,
):
    rows = list(generate_templated_pages(240))
    similarity = SimilarityConfig(3, 0.85)
    expected = brute_force_groups(rows, similarity)
    assert 20 < sum(row[3] for row in expected) < 180
    groups_df = near_duplicate_groups(
        documents(spark, rows), similarity, 16, 20_000, edges_per_chunk=50
    )
    assert_rows_equal(groups_df, expected)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [
        *make_edge_case_rows(),
        (100, " ".join(words)),
        (101, " ".join(words[:19])),
        (102, " ".join(words[4:])),
        (103, "ONE"),
    ]
    similarity = SimilarityConfig(3, 0.85)
    groups_df = near_duplicate_groups(documents(spark, rows), similarity)
    assert_rows_equal(groups_df, brute_force_groups(rows, similarity))
    assert rows_of(
        groups_df.filter("doc_id BETWEEN 100 AND 103"), "component_id"
    ) == sort_rows([(100,), (100,), (102,), (0,)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == sort_rows(
        {(row[0],) for row in make_edge_case_rows() if row[0] != 12}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
