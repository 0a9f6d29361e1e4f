"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df
from tierlake.llm.search import (
    TERM_CHAR_PATTERN,
    Bm25,
    PostingList,
    accumulate_scores,
    build_index,
    merge_indexes,
    remove_documents,
    search,
)

ITEMS_SCHEMA = "item_id bigint, text string, score string, rank string, draw string"
NO_COMPETITORS = np.empty(0, np.int64)


def brute_force_bm25(rows, items, k, k1=12, b=25):
    doc_terms = [
        (row[0], Counter(re.findall(f"{TERM_CHAR_PATTERN}+", lowercase_ascii(row[1]))))
        for row in rows
        if row[0] is not None
    ]
    doc_terms = [(doc_id, term_freq) for doc_id, term_freq in doc_terms if term_freq]
    num_docs = len(doc_terms)
    total_terms = sum(term_freq.total() for _, term_freq in doc_terms)
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    for item_id, text in items:
        scored = []
        for doc_id, term_freq in doc_terms:
            length_norm = k1 * (
                100 - b + b * term_freq.total() * num_docs // total_terms
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
                )
                * (10**9 * term_freq[term] // (1000 * term_freq[term] + length_norm))
                for term in re.findall(f"{TERM_CHAR_PATTERN}+", lowercase_ascii(text))
                if term in term_freq
            )
            scored += [(-score, doc_id)] * (score > 0)
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        )


def make_items_df(spark, items):
    return create_df(
        spark, [(*item, "clash", "clash", "clash") for item in items], ITEMS_SCHEMA, 2
    )


def test_ranking_matches_brute_force_across_segments_and_blocks(spark):
    rows = [(i * 7 % 400, generate_text(i % 330, 20 + i % 90, 300)) for i in range(400)]
    items = [(i, generate_text(i * 3, 3 + 4 * i, 300)) for i in range(12)] + [
        (12, "the of the")
    ]
    index_df = build_index(documents(spark, rows), segment_bytes=4000)
    assert index_df.select("segment").distinct().count() > 20
    assert_rows_equal(
        search(index_df, make_items_df(spark, items), 5, block_bytes=1500),
        brute_force_bm25(rows, items, 5),
    )
    assert_rows_equal(
        search(index_df, make_items_df(spark, items), 1, Bm25(20, 75)),
        brute_force_bm25(rows, items, 1, 20, 75),
    )


def test_handles_edge_case_documents_and_queries(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?! -"),
        (4, "ONE one,two"),
        (5, "中文 Éé éé 😀"),
        (6, "unseen"),
        (None, "ha"),
    ]
    items += [(7, generate_text(4, 30))] * 2 + [
        (8, "x" * 70_000),
        (9, generate_text(2, 3000)),
    ]
    result_df = search(
        build_index(documents(spark, make_edge_case_rows())),
        make_items_df(spark, items),
        3,
    )
    assert_rows_equal(result_df, brute_force_bm25(make_edge_case_rows(), items, 3))


def test_breaks_score_ties_by_lowest_doc_id_across_segments(spark):
    rows = [(i * 37 % 101, "same words") for i in range(101)] + [(500, "other")]
    result_df = search(
        build_index(documents(spark, rows), segment_bytes=100),
        make_items_df(spark, [(0, "words same")]),
        4,
    )
    assert [(row.rank, row.doc_id) for row in result_df.orderBy("rank").collect()] == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_ranking_matches_brute_force_after_incremental_deletes_and_inserts(spark):
    rows = [
        (100 + i % 190, generate_text(i, 20 + i % 50, 300)) for i in range(200)
    ] + make_edge_case_rows()
    removed_ids = [*range(100, 290, 3), 100, 5, 9, 40, None, 999]
    added_rows = [
        (doc_id, generate_text(doc_id + 500, 40, 300)) for doc_id in range(100, 400, 3)
    ]
    index_df = build_index(documents(spark, rows), segment_bytes=1500)
    index_df = remove_documents(
        index_df,
        create_df(
            spark, [(doc_id, 0) for doc_id in removed_ids], "doc_id int, segment int"
        ),
    )
    for batch in (added_rows[:50], [], added_rows[50:]):
        index_df = merge_indexes(
            index_df, build_index(documents(spark, batch), segment_bytes=1500)
        )
    items = [(i, generate_text(i * 67, 25, 300)) for i in range(12)]
    current_rows = [row for row in rows if row[0] not in removed_ids] + added_rows
    assert_rows_equal(
        search(index_df, make_items_df(spark, items), 5),
        brute_force_bm25(current_rows, items, 5),
    )


def test_supports_removing_zero_or_all_documents(spark):
    docs_df = documents(spark, [(1, "word"), (2, "other")])
    index_df = build_index(docs_df)
    assert_rows_equal(remove_documents(index_df, docs_df.limit(0)), index_df.collect())
    empty_index_df = remove_documents(index_df, docs_df)
    assert (
        empty_index_df.count() == 0
        and merge_indexes(empty_index_df, index_df).count() == index_df.count()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        search(
            build_index(documents(spark, [])), make_items_df(spark, [(1, "word")])
        ).count()
        == 0
    )
    assert (
        search(
            build_index(documents(spark, [(1, "word")])), make_items_df(spark, [])
        ).count()
        == 0
    )


def make_posting_list(impacts):
    doc_indices = sorted(impacts)
    return PostingList(
        np.array(doc_indices),
        np.array([impacts[i] for i in doc_indices]),
        max(impacts.values()),
    )


def test_common_terms_add_no_accumulators_once_rare_terms_determine_top_k():
    rare = make_posting_list({3: 9, 500: 8, 700: 1})
    common = make_posting_list(dict.fromkeys(range(1000), 5))
    doc_indices, scores = accumulate_scores(
        [(rare, 100), (common, 2), (common, 1)], 1000, 2, NO_COMPETITORS
    )
    assert (doc_indices.tolist(), scores.tolist()) == ([3, 500], [915, 815])
    assert not len(
        accumulate_scores([(rare, 100), (common, 2)], 1000, 2, np.array([911, 2000]))[0]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 11), st.integers(1, 4), min_size=1),
            st.integers(1, 5),
        )
    ),
    st.integers(1, 4),
    st.lists(st.integers(1, 40), max_size=4),
)
def test_pruning_keeps_every_document_at_or_above_kth_score(terms, k, competing_scores):
    exact_scores = [
        sum(impacts.get(i, 0) * weight for impacts, weight in terms) for i in range(12)
    ]
    weighted_postings = [
        (make_posting_list(impacts), weight) for impacts, weight in terms
    ]
    doc_indices, scores = accumulate_scores(
        weighted_postings, 12, k, np.array(competing_scores, np.int64)
    )
    threshold = max(sorted(exact_scores + competing_scores)[-k], 1)
    assert scores.tolist() == [exact_scores[i] for i in doc_indices]
    assert {i for i in range(12) if exact_scores[i] >= threshold} <= set(
        doc_indices.tolist()
    )
