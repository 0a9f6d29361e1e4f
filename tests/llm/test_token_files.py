"""Tests for token files: lossless round trips and zero-copy random access."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_reference_encoder,
    generate_text,
    get_tokenizer_path,
)
from tierlake.errors import TierlakeError
from tierlake.llm.token_files import TokenShard, read_token_files, write_token_files

TOKENIZER = "word_bpe_49k.json"


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    encode = make_reference_encoder(TOKENIZER, 1)
    shards = write_token_files(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(TOKENIZER), 1, 64
    )
    expected, start = [], 0
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        expected.append((doc_id, start, len(encode(text)), encode(text)))
        start += len(encode(text))
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.token_ids, "<u4").tolist()) for row in actual
    ] == expected
    assert len(shards) > 1


def test_sequences_are_fixed_length_masked_and_zero_copy(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(40)]
    encode = make_reference_encoder(TOKENIZER, 1)
    shards = write_token_files(
        documents(spark, list(enumerate(texts))),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER),
        1,
        50,
    )
    ids, start_flags = [], []
    for shard_info in shards:
        allocated_bytes = pa.total_allocated_bytes()
        sequences = list(TokenShard(str(tmp_path), shard_info["shard"]))
        assert pa.total_allocated_bytes() == allocated_bytes
        assert all(len(field) == 50 for sequence in sequences for field in sequence)
        assert all(
            sequence.attention_mask.true_count == 50 for sequence in sequences[:-1]
        )
        for sequence in sequences:
            unpadded_length = sequence.attention_mask.true_count
            ids += sequence.input_ids[:unpadded_length].tolist()
            start_flags += sequence.document_start.to_pylist()[:unpadded_length]
    assert ids == [token for text in texts for token in encode(text)]
    assert start_flags == [
        position == 0 for text in texts for position in range(len(encode(text)))
    ]


def test_document_can_span_batches(spark, tmp_path):
    text = "a b " * 600_000
    write_token_files(
        documents(spark, [(1, text), (1, "c")]),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER),
        1,
        1000,
    )
    long_doc, short_doc = (
        read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    encode = make_reference_encoder(TOKENIZER, 1)
    assert np.frombuffer(long_doc.token_ids, "<u4").tolist() == encode("a b")[
        :2
    ] * 600_000 + [1]
    assert (short_doc.start, np.frombuffer(short_doc.token_ids, "<u4").tolist()) == (
        1_200_001,
        encode("c"),
    )


def test_empty_input_writes_complete_corpus_that_cannot_be_overwritten(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER), 1)
    assert write_token_files(*args) == []
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(TierlakeError, match="already holds"):
        write_token_files(*args)
