"""Bitmap filters that prune a large table to the keys affected by a small change, without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import quoted

# The broadcast bitmap has one row per 64 slots: at most about two million (word index, bits) pairs.
BITMAP_BITS = 1 << 27


@dataclass(frozen=True)
class KeyFilter:
    """Bloom-style filter that keeps all rows whose ``on`` columns match ``keys``, plus a few false positives.

    The keys are hashed into a fixed-size bitmap, so it can always be broadcast and hot keys cause
    no skew. The false positive rate is about ``len(keys) / slots``, and the same keys are false
    positives in every table. Use this where extra keys are harmless, such as before recomputing,
    comparing or joining them.
    """

    keys: DataFrame
    on: Sequence[str]
    slots: int = BITMAP_BITS

    def apply(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``apply`` filters out."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = _key_hash(df, self.on)
        return _probe_bitmap(
            df,
            key_hash,
            _build_bitmap(self.keys, key_hash, self.slots),
            self.slots,
            how,
        )


@dataclass(frozen=True)
class DuplicateKeyFilter:
    """Separates rows with unique keys from potential duplicates, so that only the latter need a shuffle.

    Building the filter shuffles only key hashes. As with ``KeyFilter``, a few unique keys are false
    positives, consistently across tables. A duplicate key is never classified as unique.
    """

    bitmap: DataFrame
    on: Sequence[str]
    slots: int = BITMAP_BITS

    @classmethod
    def across(
        cls, dfs: Sequence[DataFrame], on: Sequence[str], slots: int = BITMAP_BITS
    ) -> DuplicateKeyFilter:
        """Build a filter for the keys that occur more than once across ``dfs``. Key types must match."""
        hashes_df = reduce(
            DataFrame.union,
            (df.selectExpr(f"{_key_hash(df, on)} AS _hash") for df in dfs),
        )
        return cls(
            _build_bitmap(
                hashes_df.groupBy("_hash").count().filter("count > 1"), "_hash", slots
            ),
            on,
            slots,
        )

    def repeated(self, df: DataFrame) -> DataFrame:
        return _probe_bitmap(
            df, _key_hash(df, self.on), self.bitmap, self.slots, "left_semi"
        )

    def lone(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``repeated`` filters out."""
        return _probe_bitmap(
            df, _key_hash(df, self.on), self.bitmap, self.slots, "left_anti"
        )


def _key_hash(df: DataFrame, on: Sequence[str]) -> str:
    key_sql = ", ".join(
        f"CAST({quoted(name)} AS {df.schema[name].dataType.simpleString()})"
        for name in on
    )
    return f"xxhash64({key_sql})"


def _place(key_hash: str, slots: int) -> tuple[str, str]:
    """Return SQL for a key's word index in the bitmap and its bit offset within that word."""
    slot = f"pmod({key_hash}, {slots})"
    return f"shiftright({slot}, 6)", f"CAST({slot} & 63 AS INT)"


def _build_bitmap(keys_df: DataFrame, key_hash: str, slots: int) -> DataFrame:
    word, bit = _place(key_hash, slots)
    return keys_df.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )


def _probe_bitmap(
    df: DataFrame, key_hash: str, bitmap_df: DataFrame, slots: int, how: str
) -> DataFrame:
    word, bit = _place(key_hash, slots)
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word} = _word AND getbit(_bits, {bit}) = 1"),
        how,
    )
