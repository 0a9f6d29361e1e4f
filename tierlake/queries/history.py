"""Queries, merges and rollbacks on the row-level version history of orders and customers.

A missing ref is read as an empty snapshot. Jobs that write commit to a temporary warehouse,
so the landing directory is never modified.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.errors import MergeConflictError
from tierlake.frames import create_local_df
from tierlake.functions.columns import all_not_null
from tierlake.functions.numbers import is_positive
from tierlake.history import (
    CUSTOMERS,
    ORDERS,
    History,
    StoredHistory,
    VersionedTable,
    audit,
    branches,
    expiry,
    merging,
    releases,
    review,
)
from tierlake.history.versions import Version
from tierlake.plans import gold
from tierlake.quality.suites import order_violation_conditions
from tierlake.queries import RUN_TIME
from tierlake.warehouse import MAIN, Lakehouse

log = logging.getLogger(__name__)


def time_travel_by_tag(
    spark: SparkSession, data_dir: str, version: Version = "v2"
) -> DataFrame:
    """Return the orders snapshot at a tag, branch or commit."""
    return _load_history(spark, data_dir).read(ORDERS, version)


def time_travel_by_time(
    spark: SparkSession,
    data_dir: str,
    branch: str = MAIN,
    moment: datetime = datetime(2024, 8, 15, 12),
) -> DataFrame:
    """Return the customers snapshot on a branch as of a timestamp."""
    return _load_history(spark, data_dir).read_at(CUSTOMERS, branch, moment)


def customer_analytics_at_tag(
    spark: SparkSession, data_dir: str, version: Version = "v3"
) -> DataFrame:
    """Compute gold customer metrics for a past release, reading both tables at the same version."""
    history = _load_history(spark, data_dir)
    orders = history.read(ORDERS.only("customer_id", "total_amount"), version).filter(
        is_positive(F.col("total_amount"))
    )
    return gold.customer_analytics(
        orders, history.read(CUSTOMERS.only("name"), version)
    )


def version_diff(
    spark: SparkSession, data_dir: str, old: Version = "v3", new: Version = MAIN
) -> DataFrame:
    """Return the orders inserted, deleted or updated between two versions, with old and new values."""
    return _load_history(spark, data_dir).diff(ORDERS, old, new)


def commit_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each commit with its author, timestamp and counts of inserted, updated and deleted orders."""
    return audit.build_audit_trail(_load_history(spark, data_dir), ORDERS)


def row_blame(spark: SparkSession, data_dir: str, version: Version = MAIN) -> DataFrame:
    """Return the commit and author that last changed each order."""
    return audit.blame(_load_history(spark, data_dir), ORDERS, version)


def customer_row_history(
    spark: SparkSession, data_dir: str, version: Version = MAIN
) -> DataFrame:
    """Return every version of each customer with its validity interval (SCD Type 2)."""
    return audit.build_row_history(_load_history(spark, data_dir), CUSTOMERS, version)


def quality_by_commit(
    spark: SparkSession, data_dir: str, version: Version = MAIN
) -> DataFrame:
    """Count total and invalid orders after each commit to find data quality regressions."""
    is_invalid = ~all_not_null(ORDERS.values) | ~is_positive(F.col("total_amount"))
    return audit.quality_by_commit(
        _load_history(spark, data_dir), ORDERS, version, is_invalid
    )


def branch_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each branch and tag with its head commit and its order and customer row counts."""
    return branches.count_rows_by_ref(
        _load_history(spark, data_dir), [ORDERS, CUSTOMERS]
    )


def branch_ahead_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's merge base with main and its commit and row counts ahead and behind."""
    return branches.count_ahead_behind(_load_history(spark, data_dir), ORDERS)


def unreachable_version_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits orphaned by deleted branches or failed writes, with their row counts."""
    return branches.find_unreachable_commits(
        _load_history(spark, data_dir),
        {"order_rows": ORDERS, "customer_rows": CUSTOMERS},
    )


def branch_review_metrics(
    spark: SparkSession, data_dir: str, branch: str = "dev"
) -> DataFrame:
    """Compare order counts and revenue by month and status on a branch and main, for pre-merge review."""
    sides = ("main", "dev")
    table = ORDERS.only("order_date", "total_amount", "status")
    snapshots = _load_history(spark, data_dir).states(table, main=MAIN, dev=branch)
    orders = snapshots.unpivot([], list(sides), "side", "row").select("side", "row.*")
    amount = F.col("total_amount")
    valid_orders = orders.filter(
        all_not_null(["order_date", "status"]) & is_positive(amount)
    )
    return valid_orders.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "status",
    ).agg(
        *(F.count_if(F.col("side") == side).alias(f"{side}_orders") for side in sides),
        *(
            F.sum(F.when(F.col("side") == side, amount).otherwise(0.0)).alias(
                f"{side}_revenue"
            )
            for side in sides
        ),
    )


def branch_merge(spark: SparkSession, data_dir: str, branch: str = "dev") -> DataFrame:
    """Merge a branch into main, preferring the branch on conflict, and return each order with its origin."""
    history = _load_stored_history(spark, data_dir, ORDERS)
    plan = merging.plan_merge(history, branch, MAIN, [ORDERS], prefer="source")
    merged = merging.get_merged_rows(
        merging.apply_merge(history, plan, RUN_TIME), plan, ORDERS
    )
    return merged.replace({"source": branch, "target": MAIN}, subset=["origin"])


def branch_merge_conflicts(
    spark: SparkSession, data_dir: str, branch: str = "dev"
) -> DataFrame:
    """Attempt a merge without a conflict resolution strategy and return the conflicting orders."""
    history = _load_stored_history(spark, data_dir, ORDERS)
    plan = merging.plan_merge(history, branch, MAIN, [ORDERS])
    try:
        merging.apply_merge(history, plan, RUN_TIME)
    except MergeConflictError as exc:
        log.error("%s", exc)
    return plan.conflicts(ORDERS).toDF(ORDERS.key, "main_change", "dev_change")


def branch_cell_merge(
    spark: SparkSession, data_dir: str, branch: str = "dev"
) -> DataFrame:
    """Return orders and customers after a cell-level merge into main, preferring the branch on conflict."""
    history, tables = _load_stored_history(spark, data_dir, ORDERS, CUSTOMERS), [
        ORDERS,
        CUSTOMERS,
    ]
    plan = merging.plan_merge(
        history, branch, MAIN, tables, prefer="source", by_cell=True
    )
    history = merging.apply_merge(history, plan, RUN_TIME)
    merged_dfs = (
        merging.get_merged_rows_with_conflicts(history, plan, table)
        .withColumnRenamed(table.key, "row_key")
        .withColumn("table_name", F.lit(table.name))
        for table in tables
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        merged_dfs,
    )
    return combined_df.select(
        "table_name",
        "row_key",
        *ORDERS.values,
        *CUSTOMERS.values,
        "conflicts",
        "combined",
    )


def branch_cell_conflicts(
    spark: SparkSession, data_dir: str, branch: str = "dev"
) -> DataFrame:
    """List cell and row conflicts that need manual resolution, with their base, source and target values."""
    history = _load_history(spark, data_dir)
    plan = merging.plan_merge(
        history, branch, MAIN, [ORDERS, CUSTOMERS], by_cell=True, virtual_base=True
    )
    return plan.conflict_report()


def review_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes and conflicts from merging each open branch in the review catalog into main."""
    return review.preview_merges(
        review.load_review_history(spark, data_dir, lenient=True), [ORDERS, CUSTOMERS]
    )


def version_history_expiry(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Expire history older than ``cutoff`` and return retained and archived row counts per commit."""
    tables = [ORDERS, CUSTOMERS]
    return expiry.build_expiry_report(
        expiry.expire_log_entries(
            _load_stored_history(spark, data_dir, *tables), tables, cutoff
        ),
        tables,
    )


def merge_quality_audit(
    spark: SparkSession, data_dir: str, branch: str = "dev"
) -> DataFrame:
    """Report order quality checks on main before and after a merge, applying it only if all checks pass."""
    history = _load_stored_history(spark, data_dir, ORDERS)
    plan = merging.plan_merge(history, branch, MAIN, [ORDERS], prefer="source")
    report = merging.audit_merge(history, plan, ORDERS, order_violation_conditions())
    results = report.collect()
    if failed_checks := [result.check_name for result in results if not result.passed]:
        log.error(
            "%s is not merged; failed checks: %s", branch, ", ".join(failed_checks)
        )
    else:
        merging.apply_merge(history, plan, RUN_TIME)
    return create_local_df(spark, results, report.schema)


def rollback_to_tag(
    spark: SparkSession, data_dir: str, version: Version = "v4"
) -> DataFrame:
    """Roll back orders and customers on main to ``version`` in one commit and return the reverted changes."""
    history = _load_stored_history(spark, data_dir, ORDERS, CUSTOMERS)
    return merging.rollback(history, MAIN, version, [ORDERS, CUSTOMERS], RUN_TIME)[1]


def merge_all_open_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge open feature branches that have no conflicts and add no invalid rows, and report each outcome."""
    history = _load_stored_history(spark, data_dir, ORDERS, CUSTOMERS)
    return releases.merge_open_branches(
        history, releases.default_quality_checks(), RUN_TIME
    )[1]


def branch_promotion(
    spark: SparkSession, data_dir: str, tag: str = f"release-{RUN_TIME:%Y-%m-%d}"
) -> DataFrame:
    """Promote both tables from dev through staging to main, auditing each step, and tag the release."""
    history = _load_stored_history(spark, data_dir, ORDERS, CUSTOMERS)
    return releases.promote(history, releases.default_quality_checks(), tag, RUN_TIME)[
        1
    ]


def _load_history(spark: SparkSession, data_dir: str) -> History:
    return History.in_folder(spark, data_dir, lenient=True)


def _load_stored_history(
    spark: SparkSession, data_dir: str, *tables: VersionedTable
) -> StoredHistory:
    return StoredHistory.adopt(
        Lakehouse.temporary(spark), data_dir, tables, lenient=True
    )
