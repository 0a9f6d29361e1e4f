"""Hash tree comparison: locate differences between two large tables without shuffling matching rows.

The key hash space is recursively split into ranges. A range's *digest* is its row count and the sum of
its row hashes. Digests are order-independent, so each task partially aggregates its rows and only digests
are shuffled. Each level requires another scan of both tables, restricted to the ranges that mismatched
at the previous level. The probability of a digest collision is about one in 2 ** 64.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import row_hash
from tierlake.scratch import materialize

# Each range has 2 ** LEVEL_BITS children.
LEVEL_BITS = 14

# Ranges are split until they contain about this many rows.
LEAF_ROWS = 32

# Maximum number of range ids to broadcast. Above this, the tables differ widely and a shuffle join is used.
BROADCAST_RANGES = 2_000_000

_RANGE = "_range"


@dataclass(frozen=True)
class MismatchedRanges:
    """The ``count`` leaf ranges in which two tables differ, covering ``rows`` of their combined ``total_rows``."""

    key: Sequence[str]
    bits: int
    ranges: DataFrame
    count: int
    rows: int
    total_rows: int

    @property
    def share(self) -> float:
        """The fraction of rows that still need a row-level comparison."""
        return self.rows / self.total_rows if self.total_rows else 0.0

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these ranges, keeping all rows of every mismatched key and of a few matching keys."""
        if not self.count:
            return df.limit(0)
        ranges_df = (
            F.broadcast(self.ranges) if self.count <= BROADCAST_RANGES else self.ranges
        )
        return df.join(
            ranges_df, _hash_range_id(self.key, self.bits) == F.col(_RANGE), "left_semi"
        )


def find_mismatched_ranges(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    level_bits: int = LEVEL_BITS,
    leaf_rows: int = LEAF_ROWS,
) -> MismatchedRanges:
    """Compare two tables with the same columns as multisets of rows. ``key`` need not be unique.

    Null keys are treated like any other key. Values are compared exactly; null equals null and NaN equals NaN.
    """
    columns, mismatches = left_df.columns, None
    for bits in range(level_bits, 64, level_bits):
        candidate_dfs = (
            mismatches.rows_of(df) if mismatches else df for df in (left_df, right_df)
        )
        level_df = materialize(
            _compare_range_digests(*candidate_dfs, columns, _hash_range_id(key, bits))
        )
        range_count, row_count, total_rows = level_df.selectExpr(
            "count_if(differs)", "sum(IF(differs, rows, 0))", "sum(rows)"
        ).first()
        total_rows = mismatches.total_rows if mismatches else total_rows or 0
        mismatches = MismatchedRanges(
            key,
            bits,
            level_df.filter("differs").select(_RANGE),
            range_count,
            row_count or 0,
            total_rows,
        )
        if not range_count or total_rows <= leaf_rows << bits:
            break
    return mismatches


def _hash_range_id(key: Sequence[str], bits: int) -> Column:
    return F.expr(f"shiftrightunsigned({row_hash(key)}, {64 - bits})")


def _compare_range_digests(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str], range_id: Column
) -> DataFrame:
    """Return each range's combined row count (``rows``) and a ``differs`` flag. Overflow counts as a mismatch."""
    signed_dfs = (
        df.select(
            range_id.alias(_RANGE),
            F.expr(f"{row_hash(columns)} AS hash"),
            F.lit(sign).alias("sign"),
        )
        for df, sign in ((left_df, 1), (right_df, -1))
    )
    zero_sum_checks = (
        f"try_sum(sign * {term}) <=> 0"
        for term in ("1", "shiftright(hash, 32)", "(hash & 4294967295)")
    )
    return (
        DataFrame.union(*signed_dfs)
        .groupBy(_RANGE)
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"NOT ({' AND '.join(zero_sum_checks)}) AS differs"),
        )
    )
