"""Tests for the built-in queries on the full test corpus, against SQL or Python reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_reference_encoder, split_on_whitespace
from tests.support import assert_matches_sql, assert_rows_equal
from tierlake.llm import queries, queries_sql


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passage_removal",
        "near_duplicate_components",
        "rule_verdicts",
        "benchmark_matches",
    ],
)
def test_matches_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, folder):
    labeled_rows = (
        queries.rule_verdicts(spark, folder)
        .join(queries.read_labels(spark, folder), "doc_id")
        .collect()
    )
    assert not any(
        row.quality and not row.kept and not row.base_failed for row in labeled_rows
    )
    assert np.mean([row.kept for row in labeled_rows if not row.quality]) < 0.1


def test_token_files_round_trip_every_document(spark, folder, docs):
    encode = make_reference_encoder("word_bpe_49k.json", 1)
    expected = []
    start = 0
    for doc in docs:
        token_ids = encode(doc["text"])
        expected.append((doc["doc_id"], start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert_rows_equal(queries.token_file_round_trip(spark, folder), expected)


def test_packed_sequence_count_is_near_lower_bound(spark, folder, docs):
    encode = make_reference_encoder("byte_bpe_50k.json", 2)
    expected = []
    for doc in docs:
        token_ids = encode(doc["text"])
        for chunk, end in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    chunk,
                    start,
                    end - start,
                    checksum(token_ids[start:end]),
                )
            )
    chunks = queries.packed_pieces(spark, folder).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)
    for chunk in chunks:
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id] <= 1024 - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert len(sequence_lengths) <= 1.005 * math.ceil(sequence_lengths.total() / 1024)


def test_each_source_is_within_tolerance_of_target(spark, folder, docs):
    rows = queries.source_mix(spark, folder).collect()
    rows_by_source = defaultdict(list)
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(split_on_whitespace(doc["text"])) for doc in docs
    }
    for row in rows:
        assert row.taken <= 3 * row.size
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))
    for source_rows in rows_by_source.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.02
        )

    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights, capped = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for name, w in weights.items() if name not in capped
        )
        targets = {
            name: capped.get(name, weight * budget_per_weight)
            for name, weight in weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * size
                for name, size in sizes.items()
                if targets[name] > 3 * size
            }
        ):
            break
        capped |= newly_capped
    assert_rows_equal(
        {(row.source, row.source_size, row.target) for row in rows},
        [(n, sizes[n], targets[n]) for n in sizes],
    )
