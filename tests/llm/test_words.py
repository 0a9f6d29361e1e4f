"""Tests for word splitting and token encoding against reference implementations."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    get_tokenizer_path,
    split_on_whitespace,
)
from tests.support import rows_of
from tierlake.llm import tokens
from tierlake.llm import words as W
from tierlake.llm.tokens import Encoding

TEXTS = st.lists(
    st.none()
    | st.text("ab A's1.,# \n\t\x0b\x1c\x85\xa0\u2003\u30000é́中", max_size=60),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = W.Words(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split_on_whitespace(text)]
    word_indices = words.windows(1)
    assert (
        words.passages(word_indices, 1)
        == expected
        == words.single_spaced().passages(word_indices, 1)
    )
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(words.hashes.tolist()))
        == len(set(expected))
        == len(set(zip(words.hashes.tolist(), expected)))
    )


def test_passage_hashes_are_position_independent():
    words = W.Words(
        pa.array(
            ["a b c d", "x  a\nb c", "c b a", "y" * 40 + "1 b c", "y" * 40 + "2 b c"]
        )
    )
    hashes = words.passage_hashes(words.windows(3), 3).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == len(hashes) - 1


def test_spark_expressions_match_reference(spark):
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    text_col = docs_df["text"]
    result_df = docs_df.select(
        "doc_id",
        W.split_words(text_col),
        W.single_spaced(text_col),
        W.word_count(text_col),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (
            n,
            split_on_whitespace(t),
            " ".join(split_on_whitespace(t)),
            len(split_on_whitespace(t)),
        )
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows_of(
        docs_df.filter("text IS NULL").select(W.single_spaced(text_col))
    ) == [("",)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoding = Encoding.load(spark, get_tokenizer_path(name), 7)
    reference_encode = make_reference_encoder(name, 7)

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, counts = encoding.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == [
            token for text in texts for token in reference_encode(text)
        ]
        assert counts.tolist() == [len(reference_encode(text)) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("word_hash", [hash, len])
def test_token_ids_are_independent_of_adjacent_texts_and_cache_state(
    spark, monkeypatch, name, word_hash
):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 5)
    monkeypatch.setattr(tokens, "hash", word_hash, raising=False)
    monkeypatch.setattr(tokens, "_encoder", cache(tokens._Encoder))
    encoding = Encoding.load(spark, get_tokenizer_path(name), 7)
    reference_encode = make_reference_encoder(name, 7)
    texts = [
        "skipped",
        "two  ",
        "spaces\n",
        "end",
        ".",
        "",
        None,
        " 0 a 0 b",
        "x" * 200,
        *EDGE_CASE_TEXTS,
    ]
    for _ in range(2):
        ids, counts = encoding.encode(pa.array(texts, pa.string())[1:])
        assert ids.tolist() == [
            token for text in texts[1:] for token in reference_encode(text)
        ]
        assert counts.tolist() == [len(reference_encode(text)) for text in texts[1:]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_token_encoding_matches_reference(spark, name):
    texts = [
        "a <|endoftext|> b",
        "x  <mask> y</s>",
        "plain, text",
        None,
        "<|ENDOFTEXT|>",
        "<s><|StartOfText|>.",
    ]
    ids, counts = Encoding.load(spark, get_tokenizer_path(name), 7).encode(
        pa.array(texts)
    )
    expected = list(map(make_reference_encoder(name, 7), texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids, counts = Encoding.load(spark, path, 7).encode(
        pa.array(["One, two.\nThree", None])
    )
    expected = tokenizer.encode("One, two.\nThree", add_special_tokens=False).ids
    assert (ids.tolist(), counts.tolist()) == (
        [*expected, 7, 7],
        [len(expected) + 1, 1],
    )
