"""Encode documents as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tierlake.files import Folder
from tierlake.llm.words import counts_to_offsets
from tierlake.tasks import distribute_package

# Each worker caches at most this many words, which take about 50 MB.
_KNOWN_WORDS = 1_000_000
_KNOWN_WORD_CHARS = 48

# The tokenizers library needs about 1 KB of memory per word in a call.
_WORDS_PER_CALL = 2000

# Bit flags for byte classes. No whitespace character starts with a _VISIBLE byte.
_LETTER, _STOP, _PRINTABLE, _VISIBLE = 1, 2, 4, 8
_KINDS = {
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?#*$%&",
    _PRINTABLE: bytes(range(0x21, 0x7F)),
    _VISIBLE: bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
}
_KIND_OF_BYTE = bytes(
    sum(kind for kind, members in _KINDS.items() if byte in members)
    for byte in range(256)
)

# Delimits words that are encoded in one call. No alphabetic word produces its token id.
_SEPARATOR = " 0"

# Sample text for detecting tokenizers whose output depends on context across word boundaries.
_PROBE = "It's 12 345 of.\nA e.g., x#y:\nb\nc the  New York\n\n   cafés, e ́ (A) 's ! ! 中 文\t\r\n   x "


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Encoding:
        """Load the tokenizer from ``path``, a local file or any Hadoop-compatible URI."""
        distribute_package(spark)
        location = path if ":/" in path else f"file://{os.path.abspath(path)}"
        folder, _, name = location.rpartition("/")
        definition = Folder(spark, folder).read_text(name)
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        return cls(spark.sparkContext.broadcast(definition), end_id, dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text.

        Null text is treated as empty. Special-token strings encode to their ids, as in ``tokenizers``.
        """
        ids, offsets = _encoder(self.definition.value, self.dtype).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _WordTokenCache:
    """Cache of token ids for the first words a worker sees, which include the most frequent ones.

    Entries are stored in arrays, since a dict would use several times the memory. Lookups search by hash
    and then compare the word. The first entry is a sentinel with the maximum hash, so searches stay in bounds.
    """

    def __init__(self):
        self._room = _KNOWN_WORDS
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[np.ndarray], Iterator[bytes]]
    ) -> pa.Array:
        """Return token ids for distinct ``words``. Misses are passed to ``encode`` and cached while capacity remains."""
        word_strings = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_strings), np.int64, len(word_strings))
        entries = self._entries[np.searchsorted(self._hashes, hashes)]
        is_miss = pc.not_equal(self._words.take(entries), words)
        miss_indices = np.flatnonzero(is_miss)
        encoded = pa.array(encode(word_strings[miss_indices]), pa.large_binary())
        if self._room:
            self._remember(words.take(miss_indices), hashes[miss_indices], encoded)
        return pc.replace_with_mask(self._ids.take(entries), is_miss, encoded)

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        indices = np.flatnonzero(
            pc.less_equal(pc.utf8_length(words), _KNOWN_WORD_CHARS)
        )[: self._room]
        indices = indices[np.argsort(hashes[indices])]
        insert_positions = np.searchsorted(self._hashes, hashes[indices])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[indices])
        self._entries = np.insert(
            self._entries, insert_positions, len(self._words) + np.arange(len(indices))
        )
        # Use the system pool, since Arrow's default allocator would retain the memory of the replaced arrays.
        self._words = pa.concat_arrays(
            [self._words, words.take(indices)], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays(
            [self._ids, ids.take(indices)], pa.system_memory_pool()
        )
        self._room -= len(indices)


class _Encoder:
    """Encodes each distinct word once, with its leading space, which is several times faster than full texts.

    This is exact for byte-level tokenizers that already split at those spaces and before trailing
    punctuation. Other tokenizers fall back to full-text encoding, as does any text that may contain
    a special token, since special tokens consume the surrounding whitespace.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = "|".join(
            re.escape(token["content"])
            for token in json.loads(definition)["added_tokens"]
        )
        self._dtype = dtype
        self._known = _WordTokenCache()
        self._separator = self._whole(_SEPARATOR)
        self._goes_by_word = (
            _is_byte_level(json.loads(definition))
            and len(self._separator) == 1
            and np.array_equal(
                self._by_word(pa.array([_PROBE]))[0], self._whole(_PROBE)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the start offset of each text, plus a final end offset."""
        texts = texts.fill_null("")
        needs_fallback = np.full(len(texts), not self._goes_by_word)
        if self._special:
            needs_fallback |= np.array(
                pc.match_substring_regex(texts, self._special, ignore_case=True), bool
            )
        ids, offsets = self._by_word(
            pc.if_else(needs_fallback, "", texts) if needs_fallback.any() else texts
        )
        if not needs_fallback.any():
            return ids, offsets
        fallback_ids = [
            self._whole(text) for text in texts.filter(needs_fallback).to_pylist()
        ]
        counts = np.diff(offsets)
        counts[needs_fallback] = list(map(len, fallback_ids))
        insert_positions = np.repeat(
            offsets[:-1][needs_fallback], counts[needs_fallback]
        )
        return np.insert(
            ids, insert_positions, np.concatenate(fallback_ids)
        ), counts_to_offsets(counts)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        encoded = self._known.ids_of(dict_array.dictionary, self._each)
        id_bytes, byte_offsets = _get_bytes_and_offsets(
            encoded.take(dict_array.indices)
        )
        return (
            np.frombuffer(id_bytes, self._dtype),
            byte_offsets[text_offsets] // self._dtype.itemsize,
        )

    def _each(self, words: np.ndarray) -> Iterator[bytes]:
        for batch in np.split(
            words, range(_WORDS_PER_CALL, len(words), _WORDS_PER_CALL)
        ):
            ids_by_word = self._at_once(
                [word for word in batch if word[0] == " " and word[1:].isalpha()]
            )
            yield from (
                ids_by_word.get(word) or self._whole(word).tobytes() for word in batch
            )

    def _at_once(self, words: list[str]) -> dict[str, bytes]:
        """Encode alphabetic words in one tokenizer call. Return an empty dict if the separators are ambiguous."""
        encodings = self._tokenizer.encode_batch_fast(
            [_SEPARATOR.join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encodings[0].ids, self._dtype)
        is_separator = ids == self._separator
        if is_separator.sum() != len(words):
            return {}
        ends = (
            np.flatnonzero(is_separator) - np.arange(len(words))
        ) * self._dtype.itemsize
        id_bytes = ids[~is_separator].tobytes()
        return {
            word: id_bytes[start:end]
            for word, (start, end) in zip(words, pairwise([0, *ends.tolist()]))
        }

    def _whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self._dtype
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return non-empty pre-tokens and the index at which each text starts, plus the total pre-token count.

    Splits occur at the last space before a word, at punctuation after a letter, and at a newline
    between two words.
    """
    data, text_starts = _get_bytes_and_offsets(texts.cast(pa.large_string()))
    byte_values = np.frombuffer(data, np.uint8)
    flags = np.frombuffer((b" " + data + b" ").translate(_KIND_OF_BYTE), np.uint8)
    prev_flags = flags[:-2]
    curr_flags = flags[1:-1]
    next_flags = flags[2:]
    is_delimiter = (byte_values == ord(" ")) | (byte_values == ord("\n")) & (
        prev_flags & _PRINTABLE > 0
    )
    is_boundary = np.append(
        is_delimiter & (next_flags & _VISIBLE > 0)
        | (prev_flags & _LETTER > 0) & (curr_flags & _STOP > 0),
        False,
    )
    # Never split at the last byte of a text, since its lookahead read the first byte of the next text.
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_starts)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and value offsets of a ``large_string`` or ``large_binary`` array without nulls."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _is_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    splits_words = any(
        step.get("use_regex") or step.get("behavior") == "Removed" for step in steps
    )
    preserves_bytes = any(
        step.get("type") == "ByteLevel" and not step["add_prefix_space"]
        for step in steps
    )
    return (
        splits_words
        and preserves_bytes
        and all(token["special"] for token in definition["added_tokens"])
    )


@lru_cache(maxsize=1)
def _encoder(definition: str, dtype: np.dtype) -> _Encoder:
    return _Encoder(definition, dtype)
