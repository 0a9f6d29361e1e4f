"""Tests for Merkle manifests against a reference implementation that builds trees level by level."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.merkle_model import (
    compute_root,
    compute_leaf_hash,
    build_proofs,
    sha256_hex,
)
from tests.support import assert_rows_equal, get_executed_plan, rows_of
from tierlake.errors import TierlakeError
from tierlake.llm.manifest import MerkleLayout, Manifest, proof_digest, write_manifest


def collect_hashed_columns(docs_df):
    return rows_of(docs_df, *MerkleLayout().columns)


def listed(proofs_df):
    return [
        (*row[:-1], [tuple(step) for step in row.proof]) for row in proofs_df.collect()
    ]


@pytest.mark.parametrize(
    "layout",
    [
        MerkleLayout(block_height=2),
        MerkleLayout(fan_out=2, block_height=3),
        MerkleLayout(fan_out=5),
    ],
)
def test_proofs_match_reference_for_tree_sizes_near_block_boundaries(
    spark, tmp_path, layout
):
    sizes = {
        None: 1,
        "": 2,
        "Z": 3,
        "a": 4,
        "b": 8,
        "c": 9,
        "d": 10,
        "e": 27,
        "é": 28,
        "￿": 65,
        "😀": 82,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = documents(
        spark, [(i * 101 % 997 - 300, f"text {i}", s) for i, s in enumerate(sources)]
    )
    manifest = write_manifest(docs_df, str(tmp_path), layout)
    expected = build_proofs(collect_hashed_columns(docs_df), layout.fan_out)
    assert_rows_equal(listed(manifest.proofs()), expected)
    assert (
        manifest.root == expected[0][3]
        and Manifest.read(spark, str(tmp_path)).layout == layout
    )


def test_verify_accepts_edge_case_rows_and_detects_tampering(spark, tmp_path):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (40, "another text under a used id", "a")]
    )
    manifest = write_manifest(docs_df, str(tmp_path))
    assert_rows_equal(
        listed(manifest.proofs()), build_proofs(collect_hashed_columns(docs_df))
    )
    result_df = manifest.verify(docs_df)
    assert rows_of(result_df, "verified") == [(True,)] * docs_df.count()
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "SinglePartition")
    )

    # Simulate tampering: replace a null text with an empty string, and change one row's source and another's ID.
    tampered_df = docs_df.withColumns(
        {
            "text": F.coalesce("text", F.lit("")),
            "source": F.expr("IF(doc_id = 17, 'elsewhere', source)"),
            "doc_id": F.expr("IF(doc_id = 9, 999, doc_id)"),
        }
    )
    failed = {
        row.doc_id: row
        for row in manifest.verify(tampered_df).filter("NOT verified").collect()
    }
    assert (
        set(failed) == {5, 17, 999}
        and failed[999].proof is failed[999].folded_root is None
    )
    assert (
        failed[5].folded_root
        == compute_root(compute_leaf_hash((5, None, None, 0, "")), failed[5].proof)
        != manifest.root
    )
    assert {row.doc_id for row in manifest.missing(tampered_df).collect()} == {5, 9, 17}


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, tmp_path):
    docs_df = documents(spark, [(1, "alone")])
    manifest = write_manifest(docs_df, str(tmp_path / "one"))
    leaf_hash = compute_leaf_hash(collect_hashed_columns(docs_df)[0])
    assert rows_of(
        manifest.proofs(), "subroot", "root", proof_digest(F.col("proof"))
    ) == [(leaf_hash, leaf_hash, sha256_hex())]
    with pytest.raises(TierlakeError, match="already"):
        write_manifest(docs_df, str(tmp_path / "one"))
    empty_manifest = write_manifest(documents(spark, []), str(tmp_path / "none"))
    assert empty_manifest.root is None and empty_manifest.proofs().count() == 0
    assert rows_of(empty_manifest.verify(docs_df), "doc_id", "verified") == [(1, False)]


def expected_diff(old, new):
    old, new = Counter(collect_hashed_columns(old)), Counter(
        collect_hashed_columns(new)
    )
    added, removed = (
        Counter(row[0] for row in rows.elements()) for rows in (new - old, old - new)
    )
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    return [
        (key, added[key], removed[key], change_types[key in added, key in removed])
        for key in added | removed
    ]


def test_changes_since_reports_diff_between_releases(spark, tmp_path):
    base_rows = [(i, f"text {i}", "abc"[i % 3]) for i in range(100, 160)]
    duplicates = [(900, "again", "copies")] * 9
    old_df = documents(
        spark,
        [
            *base_rows,
            *duplicates,
            (1, "alone", "gone"),
            (2, "alone", "kept"),
            (None, None, None),
        ],
    )
    edited_rows = [
        (doc_id, "edited" if doc_id == 120 else text, source)
        for doc_id, text, source in base_rows[:-1]
    ]
    new_df = documents(
        spark,
        [
            *edited_rows,
            *duplicates[:6],
            (2, "alone", "kept"),
            (None, "", None),
            (3, "first", "b"),
        ],
    )
    empty_df = documents(spark, [])
    layout = MerkleLayout(block_height=1)
    before, after = (
        write_manifest(df, str(tmp_path / name), layout)
        for name, df in (("old", old_df), ("new", new_df))
    )
    assert_rows_equal(after.changes_since(before), expected_diff(old_df, new_df))
    assert after.changes_since(after).count() == 0
    assert_rows_equal(
        write_manifest(empty_df, str(tmp_path / "none")).changes_since(before),
        expected_diff(old_df, empty_df),
    )
    with pytest.raises(TierlakeError, match="different columns"):
        after.changes_since(replace(before, layout=MerkleLayout(columns=("text",))))


def test_tampered_manifest_fails_against_published_root(spark, tmp_path):
    docs_df = documents(spark, [(i, f"text {i}", "a") for i in range(7)])
    manifest = write_manifest(docs_df, str(tmp_path))
    assert manifest.unproven(manifest.root).count() == 0
    assert (
        manifest.unproven(sha256_hex("another root")).count()
        == manifest.unproven(None).count()
        == 7
    )
    # Simulate tampering: replace one stored leaf hash and move another leaf to a tree with no blocks.
    forged_columns = {
        "leaf": F.expr(f"IF(doc_id = 2, '{sha256_hex('forged')}', leaf)"),
        "tree": F.expr("IF(doc_id = 4, 99, tree)"),
    }
    tampered = replace(manifest, leaves=manifest.leaves.withColumns(forged_columns))
    assert rows_of(tampered.unproven(manifest.root), "doc_id") == [(2,), (4,)]
