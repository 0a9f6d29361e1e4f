"""Vectorized whitespace tokenization, as Spark column expressions and as NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# English, German, French and Spanish stop words. Natural prose contains some; lists and spam do not.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from have not "
    "der die und den von zu das sich mit auf für des ist im dem nicht ein eine als auch "
    "de la le et les en un du une que est pour par avec qui dans pas sur au "
    "el y los se las del por con no una para su es al lo"
).split()

# Approximate number of text bytes a task processes at a time, which bounds its array sizes.
SLICE_BYTES = 2 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words. Null yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"{WHITESPACE_PATTERN}+"), ""
    )


def single_spaced(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null yields an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def word_count(text: Column) -> Column:
    """Count the words in a text. Null yields 0."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(f"{WORD_CHAR_PATTERN}+")
    ).cast("bigint")


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` indices of slices of about ``target_bytes``. A single text is never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], target_bytes):
            yield batch[start:end]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]``, is
    followed by a line feed, and contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        texts = pc.ascii_lower(texts) if lower else texts
        parts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        # Pad the buffer so that an 8-byte read from any word stays in bounds.
        self.data: bytes = b"\n".join([*parts, b" " * 8])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.text_starts = counts_to_offsets(
            np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        )
        self.starts, self.ends = find_true_runs(
            (self.bytes != 0x20) & (self.bytes - np.uint8(0x09) > 4)
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        hashes = splitmix64(
            hashes ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(word) for word in self.passages(pending, 1)
        ]
        return hashes

    def passage_hashes(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each span of ``counts`` words beginning at ``start_indices``."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[start_indices + counts] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def passages(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> list[bytes]:
        """Return the bytes of each span of ``counts`` words beginning at ``start_indices``."""
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        return [self.data[start:end] for start, end in bounds]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of ``word_indices``."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def single_spaced(self) -> Words:
        """Return a copy with exactly one space between the words of each text."""
        keep_mask = (self.bytes != 0x20) & (self.bytes - np.uint8(0x09) > 4)
        normalized = np.where(keep_mask, self.bytes, np.uint8(0x20))
        normalized[self.ends[self.offsets[1:][self.counts > 0] - 1]] = 0x0A
        keep_mask[self.ends] = True
        bounds = counts_to_offsets(self.ends - self.starts + 1)
        result = object.__new__(Words)
        result.data = normalized[keep_mask].tobytes() + b" " * 8
        result.bytes = np.frombuffer(result.data, np.uint8)
        result.text_starts, result.starts, result.ends = (
            bounds[self.offsets],
            bounds[:-1],
            bounds[1:] - 1,
        )
        result.offsets, result.counts = self.offsets, self.counts
        return result

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )
