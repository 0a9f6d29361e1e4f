"""Deduplication by key and duplicate key detection.

Every operator here is an aggregation, so each task partially aggregates its rows before the shuffle.
Even a hot key covering a third of the table costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_of, named, quoted

_FIRST = "_first"
_NULL_AGE_SQL = "make_dt_interval(100000000)"


def latest_row_struct(recency_cols: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a struct of ``columns`` whose minimum within a group is the group's latest row.

    ``recency_cols`` are date or TIMESTAMP_NTZ columns, most significant first; null counts as
    oldest. Ties are broken by the smallest values of ``columns``, in order, so the result is
    deterministic regardless of input order.
    """
    age_exprs = (
        f"coalesce(TIMESTAMP_NTZ '1970-01-01' - CAST({quoted(name)} AS TIMESTAMP_NTZ), {_NULL_AGE_SQL}) AS _age_{i}"
        for i, name in enumerate(recency_cols)
    )
    return F.expr(f"struct({', '.join([*age_exprs, *map(quoted, columns)])})")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], recency_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key, plus any ``extra_aggs`` computed over all of the key's rows.

    Also supports streaming, where update mode emits the keys affected by each micro-batch.
    """
    value_cols = [name for name in df.columns if name not in key]
    grouped_df = df.groupBy(*map(quoted, key)).agg(
        F.min(latest_row_struct(recency_cols, value_cols)).alias(_FIRST), *extra_aggs
    )
    select_exprs = (
        quoted(name) if name in key else f"{_FIRST}.{quoted(name)}"
        for name in df.columns
    )
    return grouped_df.selectExpr(
        *select_exprs, *map(quoted, grouped_df.columns[len(key) + 1 :])
    )


def find_first_occurrences(
    df: DataFrame,
    key: Sequence[Column],
    position_col: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the position of the first row for each key, excluding keys already in ``existing_df``.

    ``position_col`` must be unique and defines the row order. ``key`` must resolve in both DataFrames;
    keys with a null component are ignored. Join the result back on position to separate first
    occurrences from duplicates, which avoids shuffling all rows of a hot key to one task.
    """
    key_exprs = [expr.alias(f"_key_{i}") for i, expr in enumerate(key)]
    has_key = all_of(expr.isNotNull() for expr in key)
    occurrences_df = df.filter(has_key).select(*key_exprs, named(position_col))
    key_cols = occurrences_df.columns[:-1]
    if existing_df is not None:
        occurrences_df = occurrences_df.unionByName(
            existing_df.filter(has_key).select(*key_exprs), allowMissingColumns=True
        )
    first_df = occurrences_df.groupBy(*key_cols).agg(
        F.min(named(position_col)).alias(position_col),
        F.max(named(position_col).isNull()).alias("_taken"),
    )
    return first_df.filter(~F.col("_taken")).select(named(position_col))


def find_duplicate_keys(
    df: DataFrame, key: str, values: Sequence[str], time_col: str
) -> DataFrame:
    """Summarize the keys that have more than one row, including the null key.

    ``version_count`` is the number of distinct combinations of ``values``; 1 means exact duplicates.
    """
    first_seen_col = f"first_{time_col}"
    last_seen_col = f"last_{time_col}"
    versions_df = df.groupBy(key, *values).agg(
        F.count("*").alias("copies"),
        F.min(time_col).alias(first_seen_col),
        F.max(time_col).alias(last_seen_col),
    )
    key_stats_df = versions_df.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min(first_seen_col).alias(first_seen_col),
        F.max(last_seen_col).alias(last_seen_col),
    )
    return key_stats_df.filter(F.col("row_count") > 1)
