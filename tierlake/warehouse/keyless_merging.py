"""Three-way merges of tables without a primary key, such as bronze tables.

A keyless table is a multiset, so its rows never conflict. Inserts from both sides are additive, and a
row occurrence deleted by either or both sides is removed once. Compaction and clustering do not change
any rows, so they have no effect on the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.narrowing import KeyFilter
from tierlake.scratch import materialized
from tierlake.warehouse.catalog import TableVersion
from tierlake.warehouse.changes import read_unshared_files
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.parts import FILE, folder_of
from tierlake.warehouse.tables import Table
from tierlake.warehouse.transaction import Transaction, to_row_struct

# Rows are replicated in chunks of this size so the work can be distributed across tasks.
COPIES_PER_RUN = 1000


def was_overwritten(base: TableVersion, version: TableVersion) -> bool:
    """Return whether ``version`` overwrote data in ``base``. If so, it may duplicate the other side's inserts."""
    return version.overwrite != base.overwrite and bool(base.parts_not_in(version))


def merge_keyless(
    lake: Lakehouse, transaction: Transaction, base: TableVersion, source: TableVersion
) -> None:
    """Apply the changes between ``base`` and ``source`` to the transaction's table.

    The merge is metadata-only unless both sides rewrote files in the same folder. In that case, it shuffles
    the source's rewritten and new files and, from all other files, only the rows that the source deleted.
    """
    table_name = source.table.name
    target = transaction.version(table_name)
    base_parts, source_parts, target_parts = (
        {folder_of(part): part for part in version.parts}
        for version in (base, source, target)
    )
    changed_folders = [
        folder
        for folder in base_parts | source_parts
        if source_parts.get(folder) != base_parts.get(folder)
    ]
    if any(
        target_parts.get(folder)
        not in (base_parts.get(folder), base_parts.get(folder) or source_parts[folder])
        for folder in changed_folders
    ):
        _merge_by_row_counts(lake, transaction, base, source)
    else:
        transaction.detach(
            table_name,
            [base_parts[folder] for folder in changed_folders if folder in base_parts],
        )
        transaction.attach(
            table_name,
            [
                source_parts[folder]
                for folder in changed_folders
                if folder in source_parts
            ],
        )


def _merge_by_row_counts(
    lake: Lakehouse, transaction: Transaction, base: TableVersion, source: TableVersion
) -> None:
    table = source.table
    old_df, new_df = read_unshared_files(lake, base, source)
    count_deltas_df = _count_row_occurrences(table, old=old_df, new=new_df).selectExpr(
        "row", "new - old AS gain"
    )
    with materialized(count_deltas_df.filter("gain <> 0")) as changed_df:
        source_deletes_df = changed_df.filter("gain < 0")
        key_filter = KeyFilter(source_deletes_df.select("row.*"), table.columns)
        target_df = transaction.rows_near(table.name, key_filter)
        counts_df = _count_row_occurrences(
            table,
            base=key_filter.apply(lake.store.read_parts(table, base.parts)),
            target=target_df,
        )
        copies_expr = (
            "least(base + gain, target) + greatest(target - base, 0) AS copies"
        )
        remaining_df = counts_df.join(source_deletes_df, "row").selectExpr(
            "row", "target", copies_expr
        )
        with materialized(
            remaining_df.filter("copies < target").select("row", "copies")
        ) as reduced_counts_df:
            # Duplicate rows are indistinguishable, so delete all copies and reinsert the remaining number.
            rows_with_file_df = target_df.select(
                to_row_struct(table, target_df).alias("old"), FILE
            )
            deletes_df = rows_with_file_df.join(
                reduced_counts_df, F.col("old") == F.col("row"), "left_semi"
            )
            inserts_df = _replicate_rows(
                reduced_counts_df.union(changed_df.filter("gain > 0"))
            ).toDF("new")
            transaction.apply_changes(
                table.name,
                deletes_df.unionByName(inserts_df, allowMissingColumns=True),
                by_key=False,
            )


def _count_row_occurrences(table: Table, **version_dfs: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct ``row``, with one count column named after each version."""
    labeled_dfs = (
        df.select(to_row_struct(table, df), F.lit(name)).toDF("row", "side")
        for name, df in version_dfs.items()
    )
    count_cols = (F.count_if(F.col("side") == name).alias(name) for name in version_dfs)
    return reduce(DataFrame.union, labeled_dfs).groupBy("row").agg(*count_cols)


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each ``row`` the number of times given by its ``copies`` column."""
    chunks_df = counts_df.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(1, copies, {COPIES_PER_RUN})) AS first"
    )
    explode_expr = (
        f"explode(sequence(first, least(first + {COPIES_PER_RUN - 1}, copies)))"
    )
    return chunks_df.hint("rebalance").selectExpr("row", explode_expr).select("row")
