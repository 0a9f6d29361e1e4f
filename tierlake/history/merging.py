"""Row-level merges, cell-level merges and rollbacks, each written as a single new commit.

A merge is planned first. The plan contains only the keys that the source changed since the merge
base, so it scales with the branch rather than the table. It is materialized once and reused to
count conflicts, audit the result and write the commit.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierlake.errors import MergeConflictError
from tierlake.history.tables import VersionedTable
from tierlake.history.versions import History, StoredHistory, Version
from tierlake.operators.bases import iter_base_commits, find_merge_base, with_merge_base
from tierlake.operators.cells import conflicting_cells, incoming_changes
from tierlake.operators.diff import Side, change_type
from tierlake.operators.profile import stack_aggregates
from tierlake.scratch import materialize

log = logging.getLogger(__name__)

# Check name under which audits report a table's row count, alongside its data quality checks.
ROW_COUNT = "row_count"

_PLAN_COLUMNS = ("base", "source", "target", "merged", "conflicts", "is_conflict")


@dataclass(frozen=True)
class MergePlan:
    """The changes that merging ``source`` into the ``target`` branch would make.

    ``incoming`` maps each table to a DataFrame with the key, its ``base``, ``source``, ``target`` and
    ``merged`` rows, and its ``conflicts``. ``is_needed`` is false if the target descends from the
    source and would not change.
    """

    source: Version
    target: str
    source_id: int | None
    target_id: int | None
    prefer: Side | None
    is_needed: bool
    incoming: Mapping[VersionedTable, DataFrame]

    def conflicts(self, table: VersionedTable) -> DataFrame:
        """Return the keys with conflicting changes, and the change type on each side."""
        base = F.col("base")
        return (
            self.incoming[table]
            .filter("is_conflict")
            .select(
                table.key,
                *(
                    change_type(base, F.col(side)).alias(f"{side}_change")
                    for side in ("target", "source")
                ),
            )
        )

    def conflict_report(self) -> DataFrame:
        """Return all conflicts: ``table_name``, ``row_key``, ``column_name`` and the three values as strings."""
        conflict_dfs = (
            conflicting_cells(df, [table.key], table.values).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table, df in self.incoming.items()
        )
        report_df = reduce(DataFrame.union, conflict_dfs)
        return report_df.withColumnRenamed(report_df.columns[1], "row_key")

    @cached_property
    def sizes(self) -> dict[str, Row]:
        """The ``incoming_rows`` and ``conflicts`` counts, keyed by table name."""
        agg_exprs = F.expr("count(*) AS incoming_rows"), F.expr(
            "coalesce(sum(size(conflicts)), 0) AS conflicts"
        )
        count_dfs = (
            df.agg(*agg_exprs, F.lit(table.name).alias("table_name"))
            for table, df in self.incoming.items()
        )
        return {
            row.table_name: row for row in reduce(DataFrame.union, count_dfs).collect()
        }

    @property
    def conflict_count(self) -> int:
        return sum(stats.conflicts for stats in self.sizes.values())

    def taken(self, table: VersionedTable) -> DataFrame:
        """Return the incoming changes that the merge applies to the target."""
        return self.incoming[table].filter("NOT merged <=> target")


def plan_merge(
    history: History,
    source: Version,
    target: str,
    tables: Sequence[VersionedTable],
    prefer: Side | None = None,
    by_cell: bool = False,
    virtual_base: bool = False,
) -> MergePlan:
    """Plan a three-way merge against the latest common ancestor. A missing row is compared like any other value.

    ``by_cell`` combines edits to different columns of a row. With ``virtual_base``, the base is not
    chosen by commit time: it is the lowest common ancestor, or their merge if there are several.
    """
    source_id, target_id = history.resolve(source, target)
    graph = history.graph
    base = (
        find_merge_base(graph, [source_id], [target_id])
        if virtual_base
        else graph.merge_base(source_id, target_id)
    )
    versions = dict(iter_base_commits(base, "base"), source=source_id, target=target_id)
    incoming = {}
    for table in tables:
        states_df = history.states(
            table, ("base" if "base" in versions else "target", "source"), **versions
        )
        states_df, base_version = with_merge_base(
            states_df, base, "base", table.values if by_cell else ()
        )
        changes_df = incoming_changes(states_df, by_cell, prefer, base_version).select(
            table.key, *_PLAN_COLUMNS
        )
        incoming[table] = (
            changes_df.limit(0) if base == source_id else materialize(changes_df)
        )
    # When commit timestamps tie, even an ancestor of the target may not be the base and can have incoming changes.
    is_behind = not graph.is_ancestor(source_id, source_id) or graph.is_ancestor(
        source_id, target_id
    )
    is_needed = not is_behind or (
        base != source_id and not all(df.isEmpty() for df in incoming.values())
    )
    return MergePlan(source, target, source_id, target_id, prefer, is_needed, incoming)


def apply_merge(
    history: StoredHistory, plan: MergePlan, run_time: datetime
) -> StoredHistory:
    """Write the merge as a single commit with both parents. Merging again is a no-op.

    Unless the plan prefers a side, any conflict raises ``MergeConflictError`` and leaves the target unchanged.
    """
    if not plan.is_needed:
        return history
    conflict_count = plan.conflict_count
    if conflict_count and plan.prefer is None:
        key_count = sum(
            df.filter("is_conflict").count() for df in plan.incoming.values()
        )
        raise MergeConflictError(
            f"{plan.source} and {plan.target} have {conflict_count} conflicts on {key_count} keys"
        )
    message = f"Merge {plan.source} into {plan.target}"
    if conflict_count:
        message += f", settling {conflict_count} conflicts for the {plan.prefer}"
    log.info("%s", message)
    changes = {
        table: plan.taken(table).withColumnRenamed("merged", "row")
        for table in plan.incoming
    }
    return history.commit(plan.target, changes, message, run_time, plan.source_id)


def get_merged_rows(
    history: History, plan: MergePlan, table: VersionedTable
) -> DataFrame:
    """Return the target's rows after the merge, each with its ``origin``: ``both``, ``source`` or ``target``."""
    merged = F.col("merged")
    source = F.col("source")
    target = F.col("target")
    origin = (
        F.when(source.eqNullSafe(target), "both")
        .when(merged.eqNullSafe(source), "source")
        .otherwise("target")
    )
    states_df = history.states(
        table, merged=plan.target, source=plan.source_id, target=plan.target_id
    )
    return states_df.filter(merged.isNotNull()).select(
        table.key, "merged.*", origin.alias("origin")
    )


def get_merged_rows_with_conflicts(
    history: History, plan: MergePlan, table: VersionedTable
) -> DataFrame:
    """Return the merged target, with each row's ``conflicts`` count and whether it ``combined`` both sides."""
    merge_info_df = plan.incoming[table].selectExpr(
        table.key,
        "size(conflicts) AS conflicts",
        "NOT (merged <=> source OR merged <=> target) AS combined",
    )
    return (
        history.read(table, plan.target)
        .join(merge_info_df, table.key, "left")
        .fillna({"conflicts": 0, "combined": False})
    )


def compute_merge_impact(
    plan: MergePlan, table: VersionedTable, checks: Mapping[str, Column]
) -> DataFrame:
    """Compute the merge's impact on each check and on ``row_count``.

    ``change`` is the net change in matching rows, and ``newly`` counts the keys that match only
    after the merge. A violation fixed on one key does not offset one introduced on another.
    """

    def with_violation_flags(side: str, df: DataFrame) -> DataFrame:
        flags = F.array(
            *(
                condition.eqNullSafe(True) & F.col(side).isNotNull()
                for condition in all_checks.values()
            )
        )
        return df.select("*", f"{side}.*").select(
            *df.columns, flags.alias(f"{side}_shows")
        )

    all_checks = {ROW_COUNT: F.lit(True), **checks}
    flagged_df = with_violation_flags(
        "merged",
        with_violation_flags("target", plan.taken(table).select("merged", "target")),
    )
    after = F.col("merged_shows")
    before = F.col("target_shows")
    return stack_aggregates(
        flagged_df,
        [
            F.struct(
                F.lit(name).alias("check_name"),
                (F.count_if(after[i]) - F.count_if(before[i])).alias("change"),
                F.count_if(after[i] & ~before[i]).alias("newly"),
            )
            for i, name in enumerate(all_checks)
        ],
    )


def audit_merge(
    history: History,
    plan: MergePlan,
    table: VersionedTable,
    checks: Mapping[str, Column],
) -> DataFrame:
    """Count the target rows matching each check, and ``row_count``, before and after the merge.

    A check has ``passed`` if no merged row violates it; ``row_count`` passes if the merged table is
    not empty. Only the target is read in full; the delta comes from the plan.
    """
    target_df = history.read(table, plan.target_id).select(
        *table.values, F.lit(1).alias("_weight")
    )
    weighted_df = target_df.withColumn("_before", F.lit(1)).unionByName(
        _get_row_deltas(plan, table).withColumn("_before", F.lit(0))
    )
    counts_df = _count_violations(
        weighted_df, checks, count_before=F.col("_before"), count_after=F.col("_weight")
    )
    after = F.col("count_after")
    return counts_df.withColumn(
        "passed",
        F.when(F.col("check_name") == ROW_COUNT, after > 0).otherwise(after == 0),
    )


def rollback(
    history: StoredHistory,
    branch: str,
    version: Version,
    tables: Sequence[VersionedTable],
    run_time: datetime,
) -> tuple[StoredHistory, DataFrame]:
    """Restore the tables on ``branch`` to an earlier version in one new commit, preserving all history.

    Returns the new history and a report with one row per ``table_name`` and ``row_key`` rolled back,
    whose ``action`` is ``remove``, ``restore`` or ``revert``.
    """
    current, restored = F.col("now"), F.col("row")
    action = (
        F.when(restored.isNull(), "remove")
        .when(current.isNull(), "restore")
        .otherwise("revert")
        .alias("action")
    )
    changes = {}
    for table in tables:
        states_df = history.states(table, ("now", "row"), now=branch, row=version)
        changes[table] = materialize(
            states_df.filter(~current.eqNullSafe(restored)).select(
                table.key, restored, action
            )
        )
    report_df = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_key"),
                "action",
            )
            for table, df in changes.items()
        ),
    )
    if report_df.isEmpty():
        return history, report_df
    return (
        history.commit(branch, changes, f"Roll back to {version}", run_time),
        report_df,
    )


def _get_row_deltas(plan: MergePlan, table: VersionedTable) -> DataFrame:
    """Return the rows that the merge adds to the target (``_weight`` 1) and removes from it (``_weight`` -1)."""
    deltas = F.array(
        *(
            F.struct(F.col(side).alias("row"), F.lit(w).alias("_weight"))
            for side, w in (("merged", 1), ("target", -1))
        )
    )
    return (
        plan.taken(table)
        .select(F.inline(deltas))
        .filter("row IS NOT NULL")
        .select("row.*", "_weight")
    )


def _count_violations(
    df: DataFrame, checks: Mapping[str, Column], **weights: Column
) -> DataFrame:
    return stack_aggregates(
        df,
        [
            F.struct(
                F.lit(name).alias("check_name"),
                *(
                    F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).alias(alias)
                    for alias, weight in weights.items()
                ),
            )
            for name, condition in {ROW_COUNT: F.lit(True), **checks}.items()
        ],
    )
