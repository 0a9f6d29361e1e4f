"""Branch and tag reports: row counts, ahead/behind counts relative to main, and unreachable commits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.history.audit import count_changes_by_commit
from tierlake.history.tables import VersionedTable
from tierlake.history.versions import History
from tierlake.warehouse.catalog import BRANCH, MAIN


def count_rows_by_ref(history: History, tables: Sequence[VersionedTable]) -> DataFrame:
    """Return the ``row_count`` of each table at each branch and tag.

    The count is the sum of inserts minus deletes along the ref's commit chain, so each log is read
    once regardless of the number of refs. A corrupt chain containing a cycle has no root to sum
    from, so its snapshot is counted directly.
    """
    refs_df = history.refs.withColumn("head_id", F.col("commit_id"))
    chains_df = history.graph.chains(refs_df)
    cyclic_heads = [
        row.head_id for row in history.graph.circling(chains_df).toLocalIterator()
    ]
    acyclic_chains_df = chains_df.filter(~F.col("head_id").isin(cyclic_heads))

    def count_table_rows(table: VersionedTable) -> DataFrame:
        deltas_df = count_changes_by_commit(history, table.only()).select(
            "commit_id", (F.col("inserted") - F.col("deleted")).alias("rows")
        )
        acyclic_df = acyclic_chains_df.join(deltas_df, "commit_id").select(
            "head_id", "rows"
        )
        cyclic_dfs = (
            history.read(table.only(), head).select(F.lit(head), F.lit(1))
            for head in cyclic_heads
        )
        totals_df = (
            reduce(DataFrame.union, cyclic_dfs, acyclic_df)
            .groupBy("head_id")
            .agg(F.sum("rows").alias("rows"))
        )
        return refs_df.join(totals_df, "head_id", "left").select(
            "ref_name",
            F.lit(table.name).alias("table_name"),
            "ref_type",
            "commit_id",
            F.coalesce("rows", F.lit(0)).alias("row_count"),
        )

    return reduce(DataFrame.union, map(count_table_rows, tables))


def count_ahead_behind(
    history: History, table: VersionedTable, trunk: str = MAIN
) -> DataFrame:
    """Return each branch's merge base with ``trunk`` and its ahead/behind counts in commits and log entries."""
    heads_df = history.refs.filter(F.col("ref_type") == BRANCH).select(
        "ref_name", F.col("commit_id").alias("head_id")
    )
    trunk_df = history.graph.ancestors(history.resolve(trunk)).select(
        "commit_id", F.lit(True).alias("shared")
    )
    commits_df = (
        history.commits.join(
            history.log(table).groupBy("commit_id").count(), "commit_id", "left"
        )
        .join(trunk_df, "commit_id", "left")
        .fillna({"count": 0, "shared": False})
    )
    is_shared = F.col("shared")
    row_count = F.col("count")
    ancestor_stats_df = (
        history.graph.ancestors(heads_df)
        .join(commits_df, "commit_id")
        .groupBy("head_id")
        .agg(
            F.max(
                F.when(is_shared, F.struct("committed_at", "commit_id"))
            ).commit_id.alias("base_commit_id"),
            F.count_if(~is_shared).alias("ahead"),
            F.count_if(is_shared).alias("common"),
            F.sum(F.when(~is_shared, row_count)).alias("rows_ahead"),
            F.sum(F.when(is_shared, row_count)).alias("common_rows"),
        )
    )
    trunk_totals = (
        commits_df.filter(is_shared)
        .agg(F.struct(F.count("*").alias("commits"), F.sum(row_count).alias("rows")))
        .scalar()
    )
    stats_df = heads_df.join(ancestor_stats_df, "head_id", "left").fillna(
        0, ["ahead", "common", "rows_ahead", "common_rows"]
    )
    return stats_df.withColumn("trunk", trunk_totals).select(
        "ref_name",
        "base_commit_id",
        "ahead",
        (F.col("trunk.commits") - F.col("common")).alias("behind"),
        "rows_ahead",
        (F.coalesce("trunk.rows", F.lit(0)) - F.col("common_rows")).alias(
            "rows_behind"
        ),
    )


def find_unreachable_commits(
    history: History, tables: dict[str, VersionedTable]
) -> DataFrame:
    """Return commit IDs unreachable from any branch or tag, with entry counts per log. Nothing is deleted.

    ``tables`` maps output column names to tables. ``recorded`` is false for the ID of a write that
    was never committed.
    """
    sources = {
        "recorded": history.commits,
        **{name: history.log(table) for name, table in tables.items()},
    }
    ids_df = reduce(
        DataFrame.union,
        (
            df.select("commit_id", F.lit(name).alias("source"))
            for name, df in sources.items()
        ),
    )
    counts_df = ids_df.groupBy("commit_id").agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in sources)
    )
    reachable_df = history.graph.reachable(
        history.refs.select(F.col("commit_id").alias("head_id"))
    )
    return counts_df.join(reachable_df, "commit_id", "left_anti").withColumn(
        "recorded", F.col("recorded") > 0
    )
