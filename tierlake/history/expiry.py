"""Retention for row-level history. Log entries that no retained version needs are archived."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.dates import timestamp_ntz_literal
from tierlake.history.audit import with_previous_entry
from tierlake.history.tables import EXPIRED, VersionedTable
from tierlake.history.versions import History, StoredHistory
from tierlake.scratch import materialize, materialized
from tierlake.warehouse import MAIN, Table
from tierlake.warehouse.catalog import BRANCH
from tierlake.warehouse.transaction import Transaction

log = logging.getLogger(__name__)


def archive_table(table: VersionedTable) -> Table:
    """Return the archive table for expired log entries, which has the same schema as the log."""
    return replace(table.log, name=f"{table.log.name}_archive")


def find_retained_commits(
    history: History, cutoff: datetime, trunk: str = MAIN
) -> DataFrame:
    """Return the ``head_id`` of every version that must remain readable.

    This includes the head commit of every ref, its ancestors committed at or after ``cutoff``, and each
    branch's merge base with ``trunk``, so that the branch can still be merged.
    """
    graph = history.graph
    commits_df = history.commits
    refs_df = history.refs.withColumnRenamed("commit_id", "head_id")
    recent_df = graph.reachable(refs_df).join(
        commits_df.filter(F.col("committed_at") >= timestamp_ntz_literal(cutoff)),
        "commit_id",
    )
    trunk_df = commits_df.join(
        graph.ancestors(history.resolve(trunk)), "commit_id", "left_semi"
    )
    shared_df = graph.ancestors(refs_df.filter(F.col("ref_type") == BRANCH)).join(
        trunk_df, "commit_id"
    )
    merge_bases_df = shared_df.groupBy("head_id").agg(
        F.max(F.struct("committed_at", "commit_id"))["commit_id"].alias("commit_id")
    )
    ref_heads_df = commits_df.join(history.refs, "commit_id", "left_semi")
    head_dfs = (
        df.selectExpr("commit_id AS head_id")
        for df in (ref_heads_df, recent_df, merge_bases_df)
    )
    return reduce(DataFrame.union, head_dfs).distinct()


def expire_log_entries(
    history: StoredHistory, tables: Sequence[VersionedTable], cutoff: datetime
) -> StoredHistory:
    """Archive log entries that no retained commit needs, including entries from unknown commits.

    The archive and log are updated in one atomic commit, so an interrupted run loses no data. Afterwards,
    reading an expired version fails, and blame and audit trails cover only the retained entries.
    The operation is idempotent for a given cutoff.
    """
    retained_df = materialize(find_retained_commits(history, cutoff))
    chains_df = materialize(history.graph.chains(retained_df))

    def archive_entries(transaction: Transaction) -> None:
        newly_expired_df = (
            history.commits.select("commit_id")
            .subtract(retained_df)
            .subtract(transaction.read(EXPIRED))
        )
        transaction.append(EXPIRED, newly_expired_df)
        for table in tables:
            archive = archive_table(table)
            entries_df = history.log(table)
            transaction.version(archive)
            with materialized(
                _find_live_entries(history, table, chains_df).withColumn(
                    "_is_used", F.lit(True)
                )
            ) as live_df:
                flagged_df = entries_df.join(live_df, ["commit_id", table.key], "left")
                if archived_count := transaction.append(
                    archive, flagged_df.filter("_is_used IS NULL").drop("_is_used")
                ):
                    transaction.replace(
                        table.log, flagged_df.filter("_is_used").drop("_is_used")
                    )
            log.info("%s: archived %d entries", table.log.name, archived_count)

    return history.write(f"Expire the versions before {cutoff}", archive_entries)


def build_expiry_report(
    history: StoredHistory, tables: Sequence[VersionedTable]
) -> DataFrame:
    """Count ``kept_rows`` and ``archived_rows`` for each table and commit that wrote rows, excluding deletes."""
    group_cols = "table_name", "commit_id"
    entry_dfs = (
        df.filter("NOT is_delete").select(
            F.lit(table.name), "commit_id", F.lit(is_retained)
        )
        for table in tables
        for df, is_retained in (
            (history.log(table), True),
            (history.lake.read_or_empty(archive_table(table), MAIN), False),
        )
    )
    return (
        reduce(DataFrame.union, entry_dfs)
        .toDF(*group_cols, "kept")
        .groupBy(*group_cols)
        .agg(
            F.count_if("kept").alias("kept_rows"),
            F.count_if(~F.col("kept")).alias("archived_rows"),
        )
    )


def _find_live_entries(
    history: History, table: VersionedTable, chains_df: DataFrame
) -> DataFrame:
    """Return the key and ``commit_id`` of each entry that is the latest for its key on any chain in ``chains_df``.

    Reference counting avoids duplicating the log for every retained version. Each entry starts with the number
    of chains that contain it, and each entry that overwrites it subtracts its own chain count. The entry is live
    if the result is positive. A corrupt chain containing a cycle has no such ordering, so it is read directly.
    """
    cyclic_heads_df = history.graph.circling(chains_df)
    chain_counts_df = (
        chains_df.join(cyclic_heads_df, "head_id", "left_anti")
        .groupBy("commit_id")
        .count()
    )
    entries_df = with_previous_entry(history, table.only()).join(
        history.graph.for_join(chain_counts_df), "commit_id"
    )
    deltas_expr = "inline(array(struct(commit_id, count), struct(previous.commit_id, -count AS count)))"
    refcounts_df = (
        entries_df.selectExpr(table.key, deltas_expr)
        .groupBy(table.key, "commit_id")
        .agg(F.sum("count").alias("left"))
    )
    live_df = refcounts_df.filter("left > 0").drop("left")
    if cyclic_heads_df.isEmpty():
        return live_df
    cyclic_groups = (
        history.log(table)
        .join(chains_df.join(cyclic_heads_df, "head_id"), "commit_id")
        .groupBy(table.key, "head_id")
    )
    return live_df.union(
        cyclic_groups.agg(F.max_by("commit_id", "commit_no")).drop("head_id")
    ).distinct()
