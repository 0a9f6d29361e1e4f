"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import sort_rows
from tierlake.llm.substrings import remove_duplicate_substrings


def brute_force_deduplicate(rows, window):
    doc_words = [split_on_whitespace(row[1]) for row in rows]
    window_counts = Counter(
        tuple(words[i : i + window])
        for words in doc_words
        for i in range(len(words) - window + 1)
    )
    for row, words in zip(rows, doc_words):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if window_counts[tuple(words[i : i + window])] > 1
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield row[0], len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    summary = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in actual
    ]
    assert sort_rows(summary) == sort_rows(brute_force_deduplicate(rows, window))
    assert all(
        row.n_removed == sum(span.n_words for span in row.removed_spans)
        for row in actual
    )
    return actual


@pytest.mark.parametrize("hot_seed", [1, 5000])
def test_removes_only_duplicate_substrings(spark, hot_seed):
    shared = split_on_whitespace(generate_text(100, 120))
    rows = [
        (
            n,
            f"{generate_text(n, 50)} {' '.join(shared[n : n + 30 + 2 * n])}\n{generate_text(-n - 1, 40)}",
        )
        for n in range(25)
    ]
    rows += [
        (50, f"{generate_text(200, 35)} between {generate_text(200, 35)}"),
        (51, f"{generate_text(201, 34)} between {generate_text(201, 34)}"),
    ]
    # Matches must align with word boundaries.
    rows += [
        (52, generate_text(202, 35)),
        (53, generate_text(202, 35)),
        (54, f"pre{generate_text(202, 35)}"),
        (55, f"{generate_text(202, 35)}post"),
    ]
    assert_matches_brute_force(spark, rows, 35, shard_bytes=3000, hot_seed=hot_seed)


@pytest.mark.parametrize(("window", "hot_seed"), [(2, 5000), (7, 3), (9, 5000)])
def test_small_vocabulary_matches_brute_force(spark, window, hot_seed):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "ab"], k=rng.randrange(40))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=500, hot_seed=hot_seed)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = f"{'y' * 300_000} {generate_text(7, 40)}"
    actual = assert_matches_brute_force(
        spark,
        [
            *make_edge_case_rows(),
            (70, long_text, "a"),
            (71, long_text, "a"),
            (72, "z" + long_text, "a"),
        ],
        35,
    )
    original_texts = {row[0]: row[1] for row in make_edge_case_rows()}
    assert all(
        row.text == original_texts[row.doc_id] for row in actual if not row.n_removed
    )
    assert all(
        row[name] == name
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name != "n_words"
    )


def test_preserves_whitespace_around_remaining_text(spark):
    actual = (
        remove_duplicate_substrings(
            documents(spark, [(1, "A\n\nx y  z\tB \n"), (2, "x\ny z")]), 3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, list(map(tuple, row.removed_spans))) for row in actual] == [
        ("A\n\nB \n", [(1, 3)]),
        ("", [(0, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
