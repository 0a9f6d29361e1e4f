"""Tests comparing scaled fingerprint estimates with exact containment."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import create_df, get_executed_plan, rows_of
from tierlake.llm.fingerprints import (
    containment,
    fingerprint,
    merge,
    merge_fingerprints_by_group,
    with_fingerprint,
)


def shingles(text):
    words = split_on_whitespace(text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize(("fraction", "tolerance"), [(1.0, 1e-12), (1 / 8, 0.12)])
def test_containment_for_texts_of_very_different_lengths(spark, fraction, tolerance):
    full_text = generate_text(1, 20_000)
    quote = " ".join(split_on_whitespace(full_text)[5000:6000])
    pairs = [
        (quote, full_text),
        (full_text, quote),
        (f"{quote} {generate_text(2, 1000)}", full_text),
        (generate_text(3, 1000), full_text),
    ]
    part_fingerprint, whole_fingerprint = (
        fingerprint(F.col(name), fraction=fraction) for name in ("part", "whole")
    )
    actual = (
        create_df(spark, pairs, "part string, whole string")
        .select(containment(part_fingerprint, whole_fingerprint))
        .collect()
    )
    expected = [len(shingles(a) & shingles(b)) / len(shingles(a)) for a, b in pairs]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=tolerance)


def test_short_quote_containment_is_one_or_null(spark):
    full_text = generate_text(1, 2000)
    quotes_df = create_df(
        spark,
        [
            (" ".join(split_on_whitespace(full_text)[i : i + 8]),)
            for i in range(0, 1600, 8)
        ],
        "quote string",
    )
    containment_df = quotes_df.select(
        containment(fingerprint(F.col("quote")), fingerprint(F.lit(full_text)))
    )
    assert set(rows_of(containment_df)) == {(1.0,), (None,)}


def test_merge_by_group_handles_nulls_and_column_name_collision(spark):
    rows = [
        (None, [1, 2]),
        (None, [2, 3]),
        ("a", None),
        ("a", []),
        ("b", [1]),
        ("b", [1]),
    ]
    merged_df = merge_fingerprints_by_group(
        create_df(spark, rows, "hash string, fingerprint array<bigint>"), ["hash"]
    )
    assert (
        set(rows_of(merged_df, "hash", "hash_"))
        == {(None, 1), (None, 2), (None, 3), ("b", 1)}
        and merged_df.count() == 4
    )


def test_merged_fingerprints_match_full_text_fingerprint(spark):
    words = split_on_whitespace(generate_text(1, 600))
    rows = [
        (
            " ".join(words[: split + 4]),
            " ".join(words[split:end]),
            " ".join(words[:end]),
        )
        for split, end in ((300, 600), (1, 6))
    ]
    texts_df = create_df(spark, rows, "first string, second string, both string")
    fingerprints_df = texts_df.select(
        *(fingerprint(F.col(name)).alias(name) for name in texts_df.columns)
    )
    assert (
        rows_of(
            fingerprints_df.select(
                merge(F.col("first"), F.col("second")) == F.col("both")
            )
        )
        == [(True,)] * 2
    )
    parts_df = fingerprints_df.select(
        F.size("both").alias("group"),
        F.explode(F.array("first", "second")).alias("fingerprint"),
    )
    assert rows_of(merge_fingerprints_by_group(parts_df, ["group"])) == rows_of(
        fingerprints_df.select(F.size("both"), F.explode("both"))
    )


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    fingerprints_df = with_fingerprint(
        documents(spark, make_edge_case_rows(), partitions=1)
    )
    assert not any(
        node in get_executed_plan(fingerprints_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    rows = fingerprints_df.withColumn(
        "itself", containment(F.col("fingerprint"), F.col("fingerprint"))
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.itself == (1 if row.fingerprint else None) for row in rows
    )
    rows = with_fingerprint(
        documents(spark, make_edge_case_rows()), fraction=1.0
    ).collect()
    assert all(
        bool(row.fingerprint) == bool(split_on_whitespace(row.text)) for row in rows
    )
    assert len({tuple(row.fingerprint) for row in rows}) == len(
        {tuple(split_on_whitespace(row.text)) for row in rows}
    )
    assert with_fingerprint(documents(spark, [])).count() == 0
