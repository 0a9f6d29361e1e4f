"""Feature branch merges and release promotion, gated by data quality checks.

Each merge covers all tables in one commit, so either all of them are merged or none are.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierlake.errors import CatalogConstraintError
from tierlake.frames import create_local_df
from tierlake.history.merging import (
    ROW_COUNT,
    MergePlan,
    apply_merge,
    audit_merge,
    compute_merge_impact,
    plan_merge,
)
from tierlake.history.tables import CUSTOMERS, ORDERS, VersionedTable
from tierlake.history.versions import History, StoredHistory
from tierlake.quality.suites import (
    customer_violation_conditions,
    order_violation_conditions,
)
from tierlake.warehouse.catalog import BRANCH, MAIN

log = logging.getLogger(__name__)

MERGED = "merged"
UP_TO_DATE = "up_to_date"
CONFLICT = "conflict"
FAILED_AUDIT = "failed_audit"
NOT_RUN = "not_run"

# Environment branches, in promotion order.
ENVIRONMENTS = ("dev", "staging", MAIN)

# Maximum fraction of a table's rows that may violate any one check in a release.
TOLERANCE = 0.01

MERGE_REPORT_SCHEMA = (
    "step int, ref_name string, table_name string, outcome string, incoming_rows bigint, "
    "conflicts bigint, row_change bigint, worse_checks string"
)
PROMOTION_REPORT_SCHEMA = (
    "step int, source string, target string, table_name string, outcome string, incoming_rows bigint, "
    "conflicts bigint, rows_before bigint, rows_after bigint, failed_checks string"
)

# For each table, the named conditions that flag a row as invalid.
QualityChecks = Mapping[VersionedTable, Mapping[str, Column]]

# One table's check results, keyed by check name.
CheckResults = Mapping[str, Row]


def default_quality_checks() -> QualityChecks:
    return {
        ORDERS: order_violation_conditions(),
        CUSTOMERS: customer_violation_conditions(),
    }


def find_open_branches(
    history: History, target: str = MAIN, exclude: Collection[str] = ENVIRONMENTS
) -> DataFrame:
    """Return the branches with commits not yet merged into ``target``, oldest head commit first."""
    merged_commits_df = history.graph.ancestors(history.resolve(target))
    return (
        history.refs.filter(
            (F.col("ref_type") == BRANCH) & ~F.col("ref_name").isin(target, *exclude)
        )
        .join(merged_commits_df, "commit_id", "left_anti")
        .join(history.commits, "commit_id")
        .orderBy("committed_at", "ref_name")
        .select("ref_name")
    )


def merge_open_branches(
    history: StoredHistory,
    table_checks: QualityChecks,
    run_time: datetime,
    target: str = MAIN,
    by_cell: bool = False,
) -> tuple[StoredHistory, DataFrame]:
    """Merge the open feature branches sequentially, each against the result of the previous merges.

    A branch is skipped and stays open if it conflicts with the target or would introduce new
    violations. ``by_cell`` merges at cell level, using a virtual base where needed, so fewer are skipped.
    Returns the new history and one report row per branch and table.
    """
    report_rows = []
    for step, (branch,) in enumerate(
        find_open_branches(history, target).toLocalIterator(), 1
    ):
        plan = plan_merge(
            history,
            branch,
            target,
            list(table_checks),
            by_cell=by_cell,
            virtual_base=by_cell,
        )
        impacts = _collect_results_by_table(
            {
                table: compute_merge_impact(plan, table, checks)
                for table, checks in table_checks.items()
            }
        )
        regressions = {
            name: _get_regressed_checks(results) for name, results in impacts.items()
        }
        outcome = _get_merge_outcome(plan, has_failed=any(regressions.values()))
        if outcome == MERGED:
            history = apply_merge(history, plan, run_time)
        elif outcome != UP_TO_DATE:
            log.error("%s stays open: %s", branch, outcome)
        for name, stats in plan.sizes.items():
            counts = (
                stats.incoming_rows,
                stats.conflicts,
                impacts[name][ROW_COUNT].change,
            )
            report_rows.append(
                (step, branch, name, outcome, *counts, ",".join(regressions[name]))
            )
    return history, create_local_df(
        history.lake.spark, report_rows, MERGE_REPORT_SCHEMA
    )


def promote(
    history: StoredHistory,
    table_checks: QualityChecks,
    tag: str,
    run_time: datetime,
    environments: Sequence[str] = ENVIRONMENTS,
    tolerance: float = TOLERANCE,
) -> tuple[StoredHistory, DataFrame]:
    """Merge each branch in ``environments`` into the next, and tag the last one as the release.

    Conflicts resolve to the source. Before a branch is updated, its merged tables are audited: each
    must be non-empty, and no check's violation rate may exceed ``tolerance``. The first failed
    audit stops the promotion, and nothing is tagged. Returns the new history and one report row
    per step and table.
    """
    if history.has_ref(tag):
        raise CatalogConstraintError(f"{tag} exists already; a release needs a new tag")
    report_rows, has_failed = [], False
    for step, (source, target) in enumerate(pairwise(environments), 1):
        if has_failed:
            report_rows += [
                (
                    step,
                    source,
                    target,
                    table.name,
                    NOT_RUN,
                    None,
                    None,
                    None,
                    None,
                    None,
                )
                for table in table_checks
            ]
            continue
        plan = plan_merge(history, source, target, list(table_checks), prefer="source")
        audits = _collect_results_by_table(
            {
                table: audit_merge(history, plan, table, checks)
                for table, checks in table_checks.items()
            }
        )
        failed_checks = {
            name: _get_failed_checks(results, tolerance)
            for name, results in audits.items()
        }
        has_failed = any(failed_checks.values())
        if has_failed:
            log.error(
                "%s is not promoted to %s; failed checks: %s",
                source,
                target,
                failed_checks,
            )
        else:
            history = apply_merge(history, plan, run_time)
        for name, stats in plan.sizes.items():
            row_counts = audits[name][ROW_COUNT]
            counts = (
                stats.incoming_rows,
                stats.conflicts,
                row_counts.count_before,
                row_counts.count_after,
            )
            report_rows.append(
                (
                    step,
                    source,
                    target,
                    name,
                    _get_merge_outcome(plan, has_failed),
                    *counts,
                    ",".join(failed_checks[name]),
                )
            )
    if not has_failed:
        history = history.create_ref(tag, environments[-1])
    release_tag = F.lit(None if has_failed else tag).cast("string")
    return history, create_local_df(
        history.lake.spark, report_rows, PROMOTION_REPORT_SCHEMA
    ).withColumn("release_tag", release_tag)


def _get_merge_outcome(plan: MergePlan, has_failed: bool) -> str:
    if plan.prefer is None and plan.conflict_count:
        return CONFLICT
    if has_failed:
        return FAILED_AUDIT
    return MERGED if plan.is_needed else UP_TO_DATE


def _collect_results_by_table(
    result_dfs: Mapping[VersionedTable, DataFrame],
) -> dict[str, CheckResults]:
    """Collect the check results of all tables in one job. Each table has only a few result rows."""
    labelled_dfs = (
        df.withColumn("table_name", F.lit(table.name))
        for table, df in result_dfs.items()
    )
    results_by_table = {table.name: {} for table in result_dfs}
    for row in reduce(DataFrame.union, labelled_dfs).collect():
        results_by_table[row.table_name][row.check_name] = row
    return results_by_table


def _get_regressed_checks(results: CheckResults) -> list[str]:
    return [
        name
        for name, result in results.items()
        if name != ROW_COUNT and result.newly > 0
    ]


def _get_failed_checks(results: CheckResults, tolerance: float) -> list[str]:
    row_count = results[ROW_COUNT].count_after
    if not row_count:
        return [ROW_COUNT]
    return [
        name
        for name, result in results.items()
        if name != ROW_COUNT and result.count_after > tolerance * row_count
    ]
