"""Comparing and merging versions of a table.

Keyed comparisons operate on *aligned* DataFrames: one row per key and one struct column per version,
which is null if the key is missing from that version. Values are compared exactly; null equals null
and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_matching_labels, named, quoted

# The two sides of a merge: the source branch is merged into the target branch.
Side = Literal["source", "target"]


def align_versions(
    key: Sequence[str], values: Sequence[str], **versions: DataFrame
) -> DataFrame:
    """Align table versions on a unique key in a single shuffle, producing one struct column per version."""
    key_cols = list(map(quoted, key))
    row_struct = f"struct({', '.join([*map(quoted, values), 'true AS _present'])})"
    tagged_dfs = (
        df.selectExpr(*key_cols, f"{i} AS _version", f"{row_struct} AS _row")
        for i, df in enumerate(versions.values())
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*key_cols)
        .agg(
            *(
                F.expr(f"max(IF(_version = {i}, _row, NULL)) AS {quoted(label)}")
                for i, label in enumerate(versions)
            )
        )
    )


def change_type(old: Column, new: Column) -> Column:
    """Classify the change between two aligned versions as ``insert``, ``delete`` or ``update``; null if equal."""
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return F.when(~old.eqNullSafe(new), action)


def changed_rows(
    aligned_df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``old`` and ``new`` differ, with the ``action`` and their last known values."""
    old, new = F.col("old"), F.col("new")
    return aligned_df.filter(~old.eqNullSafe(new)).select(
        *map(named, key),
        change_type(old, new).alias("action"),
        *(
            F.expr(f"coalesce(new, old).{quoted(name)} AS {quoted(name)}")
            for name in values
        ),
    )


def describe_changes(
    aligned_df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``old`` and ``new`` differ, with both values of every column."""
    old, new = F.col("old"), F.col("new")
    changed_columns = all_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in values}
    )
    return aligned_df.filter(~old.eqNullSafe(new)).select(
        *map(named, key),
        change_type(old, new).alias("change_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        *(
            F.expr(f"{side}.{quoted(name)} AS {quoted(f'{side}_{name}')}")
            for name in values
            for side in ("old", "new")
        ),
    )


def keyless_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ, with ``old_count`` and ``new_count``."""
    is_new = F.col("_is_new")
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts_df = combined_df.groupBy(*map(named, old_df.columns)).agg(
        F.count_if(~is_new).alias("old_count"), F.count_if(is_new).alias("new_count")
    )
    return counts_df.filter(F.col("old_count") != F.col("new_count"))
