"""Tests for each corpus pipeline stage on synthetic defects, edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import create_df, rows_of
from tierlake.scratch import materialize

PASSAGE = generate_text(500, 60)


def run_stages(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        results[name] = docs_df = materialize(stage(spark, docs_df, str(data_dir)))
    return results


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 150 + n) for n in range(60)}
    # Synthetic texts, deliberately corrupted for this test.
    low_quality = {
        100 + n: generate_text(n + 100, 150).replace(" ", "%%% ") for n in range(30)
    }
    duplicates = {200: clean[0], 201: edited(clean[1], 0, 1)}
    with_passage = {
        300 + n: f"{generate_text(300 + n, 100)} {PASSAGE}" for n in range(2)
    }
    rows = [
        (n, text, "ab"[n % 2])
        for n, text in (clean | low_quality | duplicates | with_passage).items()
    ]
    results = run_stages(
        spark, tmp_path, rows, [(n, int(n in clean)) for n in clean | low_quality]
    )

    def collect_texts(stage):
        return dict(rows_of(results[stage], "doc_id", "text"))

    assert collect_texts("quality") == clean | duplicates | with_passage
    assert collect_texts("near_duplicates") == clean | with_passage
    assert collect_texts("repeated_passages") == clean | {
        n: text.removesuffix(PASSAGE) for n, text in with_passage.items()
    }
    assert results["repeated_passages"].filter("n_chars <> length(text)").count() == 0
    source_counts = Counter(row.source for row in results["mixing"].collect())
    assert source_counts["a"] / source_counts["b"] == pytest.approx(5 / 2, rel=0.2)
    packed_doc_ids = [
        n
        for row in results["packing"].collect()
        for n, start in zip(row.doc_ids, row.starts)
        if start == 0
    ]
    assert Counter(packed_doc_ids) == Counter(
        row.doc_id for row in results["mixing"].collect()
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    results = run_stages(spark, tmp_path, make_edge_case_rows(), [])
    assert (
        results["quality"].count() == len(make_edge_case_rows())
        and results["packing"].count() > 0
    )

    def count_texts(stage):
        return Counter((row.doc_id, row.text) for row in results[stage].collect())

    # Document 12 is a duplicate of 11, and document 9 is a single repeated word.
    deduplicated = Counter({row[:2] for row in make_edge_case_rows() if row[0] != 12})
    assert count_texts("near_duplicates") == deduplicated
    assert count_texts("repeated_passages") == Counter(
        row for row in deduplicated if row[0] != 9
    )
    assert all(
        row in deduplicated and split_on_whitespace(row[1]) and copies <= 3
        for row, copies in count_texts("mixing").items()
    )
    packed_doc_ids = [
        n
        for row in results["packing"].collect()
        for n, start in zip(row.doc_ids, row.starts)
        if start == 0
    ]
    assert Counter(packed_doc_ids) == Counter(
        doc_id for doc_id, _ in count_texts("mixing").elements()
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
