"""Quality gates that block data from being written or published when checks fail."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierlake.errors import QualityGateError, CatalogConstraintError
from tierlake.quality.checks import Check, enforce_checks, run_checks
from tierlake.scratch import materialize
from tierlake.warehouse import MAIN, Lakehouse, Table
from tierlake.warehouse.loading import load
from tierlake.warehouse.merging import merge
from tierlake.warehouse.transaction import LoadCounts, Transaction

log = logging.getLogger(__name__)


class AuditResult(NamedTuple):
    """The ``results`` of the checks on a staging branch, and whether it was ``published``."""

    results: list[Row]
    published: bool

    def observed(self, check_name: str) -> int:
        """Sum the observed counts of all checks named ``check_name``."""
        return sum(
            result.observed
            for result in self.results
            if result.check_name == check_name
        )


def append_if_passing(
    lake: Lakehouse,
    table: Table,
    rows: DataFrame,
    checks: Sequence[Check],
    branch: str = MAIN,
) -> LoadCounts:
    """Append ``rows`` if all checks pass; otherwise raise and leave the table unchanged."""
    enforce_checks(rows, checks, f"the load into {table.name}")
    with lake.transaction(branch, f"Append to {table.name}") as transaction:
        return load(transaction, table, rows)


def append_passing_deliveries(
    lake: Lakehouse,
    table: Table,
    rows: DataFrame,
    day: str,
    checks: Sequence[Check],
    branch: str = MAIN,
) -> DataFrame:
    """Validate the rows for each date in column ``day`` separately, and append the days that pass.

    Takes one scan to validate and one to write, regardless of the number of days. Failed days are
    logged as errors and not written. Returns the check results per day.
    """
    results_df = materialize(run_checks(rows, checks, by=[day]))
    # There is one suite result per calendar day, which bounds the size of both the collect and the broadcast.
    failed_dates = sorted(
        str(row[0])
        for row in results_df.filter("NOT report_passed")
        .select(day)
        .distinct()
        .collect()
    )
    if failed_dates:
        log.error(
            "%s: refused %d deliveries: %s",
            table.name,
            len(failed_dates),
            ", ".join(failed_dates),
        )
    passed_dates_df = F.broadcast(
        results_df.filter("report_passed").select(day).distinct()
    )
    with lake.transaction(
        branch, f"Append checked deliveries to {table.name}"
    ) as transaction:
        load(transaction, table, rows.join(passed_dates_df, day, "left_semi"))
    return results_df


def write_audit_publish(
    lake: Lakehouse,
    table: Table,
    rows: DataFrame,
    checks: Sequence[Check],
    staging: str,
    target: str = MAIN,
) -> AuditResult:
    """Append ``rows`` on a new staging branch, validate the full table, and merge the branch if it passes.

    The audit reads the written files rather than re-evaluating the query plan. A failed load stays
    readable on ``staging``. If ``target`` has advanced concurrently, the merged table is validated again.
    """
    if not lake.create_branch(staging, target):
        raise CatalogConstraintError(f"staging branch {staging!r} exists already")
    lake.append(table, rows, staging)
    audited_version = lake.version(table, staging)
    results = run_checks(lake.read(table, staging), checks).collect()

    def validate_merged_table(transaction: Transaction) -> None:
        if transaction.version(table) != audited_version:
            enforce_checks(
                transaction.read(table), checks, f"{table.name} merged with {target}"
            )

    published = all(result.passed for result in results)
    if published:
        try:
            merge(lake, staging, target, audit=validate_merged_table)
        except QualityGateError as error:
            log.error("%s", error)
            published = False
    if not published:
        log.error(
            "%s: the load failed its audit and stays on branch %s", table.name, staging
        )
    return AuditResult(results, published)
