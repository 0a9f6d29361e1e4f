"""Exactly-once ingestion of daily deliveries into bronze, with optional quality checks and withdrawal.

A ledger, committed with the data, records each loaded file and delivery date with a digest of its rows.
An additional file for a known date is therefore treated as new, and reruns are idempotent. A date is
diffed against the stored rows, and the difference loaded, only if a known file's rows for that date
have changed or the rows have no source file.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.errors import CatalogConstraintError
from tierlake.functions.columns import row_hash
from tierlake.functions.dates import is_date_in
from tierlake.plans.bronze import layer_transaction
from tierlake.quality.checks import Check, run_checks
from tierlake.quality.trend import QUALITY_HISTORY, add_results, add_trend_columns
from tierlake.scratch import materialize, materialized
from tierlake.session import run_concurrently
from tierlake.sources.landing import FILE_NAME, FILE_STAMP
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.loading import (
    get_excluded_days,
    load,
    rejects_table_name,
    set_excluded_days,
)
from tierlake.warehouse.transaction import LoadCounts, Transaction

log = logging.getLogger(__name__)

DATE_COLUMN = S.DELIVERED_ON

# Ledger placeholder for the file name and stamp of rows without a known source file.
_UNKNOWN = ""

_ENTRY = (DATE_COLUMN, FILE_NAME, FILE_STAMP)
_CONTENT = "content"
_NEW, _SAME, _DOUBTFUL = "new", "same", "doubtful"

# Table mark that stores the bronze table's digest from when the ledger last covered all of its dates.
_LISTED = "listed"


class AuditConfig(NamedTuple):
    """Quality ``checks`` to run on each delivery. A null in any ``vital`` column rejects the delivery."""

    checks: Sequence[Check]
    vital: Sequence[str]


def ledger_table(table: Table) -> Table:
    columns = {DATE_COLUMN: S.DATE, FILE_NAME: S.STRING, FILE_STAMP: S.STRING}
    return Table.declare(
        f"{table.name}_deliveries", columns, optional=[DATE_COLUMN]
    ).with_tracking({_CONTENT: S.STRING})


def rejected_deliveries_table(table: Table) -> Table:
    """Return the quarantine table for the raw rows of rejected deliveries."""
    return Table.holding(f"{table.name}_refused", table.schema)


def ingest_new(
    lake: Lakehouse,
    table: Table,
    feed: DataFrame,
    audit: AuditConfig | None = None,
    marks: Mapping[str, str] | None = None,
) -> LoadCounts:
    """Append the rows of ``feed`` not yet ingested into bronze. Incomplete rows go to the rejects table.

    ``feed`` should include source file metadata, as added by ``read_feed``, so that only the delivery date
    is read from known files. With an ``audit``, results are written to the quality history in the same
    commit, and a rejected delivery is quarantined without blocking the others. Withdrawn dates are excluded.
    """
    with layer_transaction(
        lake, S.BRONZE, f"Load new deliveries into {table.name}"
    ) as transaction:
        withdrawn_dates = get_excluded_days(transaction.version(table), DATE_COLUMN)
        ledger_df = _read_known_deliveries(transaction, table)
        feed = feed.filter(~_is_delivered_on(withdrawn_dates))
        if FILE_NAME not in feed.columns:
            feed = feed.withColumn(FILE_NAME, F.lit(_UNKNOWN))
        if (
            FILE_STAMP in feed.columns
            and transaction.version(ledger_table(table)).parts
        ):
            feed = feed.filter(
                _is_delivered_on(
                    _collect_dates(
                        _anti_join(feed.select(*_ENTRY).distinct(), ledger_df, *_ENTRY)
                    )
                )
            )
        with materialized(
            _classify_deliveries(
                _anti_join(_fingerprint_deliveries(feed, table), ledger_df, *_ENTRY),
                ledger_df,
            )
        ) as pending_df:
            dates_by_state = defaultdict(set)
            for state, delivery_date in (
                pending_df.select("state", DATE_COLUMN).distinct().collect()
            ):
                dates_by_state[state].add(delivery_date)
            if not dates_by_state:
                return LoadCounts(0, 0)
            new_df, load_dates = (
                _get_new_rows(
                    transaction, table, feed, pending_df, dates_by_state[_DOUBTFUL]
                ),
                dates_by_state[_NEW] | dates_by_state[_DOUBTFUL],
            )
            if audit and load_dates:
                new_df = _quarantine_failed_deliveries(
                    transaction,
                    table,
                    new_df,
                    audit,
                    _collect_dates(ledger_df.filter(_is_delivered_on(load_dates))),
                )
            updated_ledger_df = _anti_join(
                ledger_df, pending_df, DATE_COLUMN, FILE_NAME
            ).unionByName(pending_df.drop("state"))
            counts, _ = run_concurrently(
                lake.spark,
                lambda: load(transaction, table, new_df),
                lambda: transaction.replace(
                    ledger_table(table), updated_ledger_df.hint("rebalance")
                ),
            )
        for name, value in {
            _LISTED: transaction.version(table).digest,
            **(marks or {}),
        }.items():
            transaction.mark(table, name, value)
    log.info(
        "%s: appended %d rows of %d deliveries",
        table.name,
        counts.loaded,
        len(load_dates),
    )
    return counts


def get_audit_results(lake: Lakehouse, table: Table, audit: AuditConfig) -> DataFrame:
    """Return whether each audited delivery was ``refused``, and whether any count ``degraded`` since the previous one."""
    history_df = lake.read_or_empty(QUALITY_HISTORY, S.BRONZE)
    return (
        add_trend_columns(history_df.filter(F.col("table_name") == table.name))
        .groupBy(DATE_COLUMN)
        .agg(
            F.bool_or(_is_critical_failure(audit)).alias("refused"),
            F.bool_or("degraded").alias("degraded"),
        )
    )


def withdraw(lake: Lakehouse, table: Table, dates: Collection[date]) -> None:
    """Delete deliveries from bronze in one commit, and exclude their dates from all loads until ``readmit``."""
    with layer_transaction(
        lake, S.BRONZE, f"Withdraw {len(dates)} deliveries from {table.name}"
    ) as transaction:
        version = transaction.version(table.name)
        if DATE_COLUMN not in version.table.columns:
            raise CatalogConstraintError(
                f"no row of {table.name} has a day of delivery"
            )
        for name in _find_dated_tables(
            transaction, table.name, rejects_table_name(table)
        ):
            transaction.delete(name, _is_delivered_on(dates))
        set_excluded_days(
            transaction,
            table,
            DATE_COLUMN,
            get_excluded_days(version, DATE_COLUMN).union(dates),
        )
        if version.marks.get(_LISTED) == version.digest:
            transaction.mark(
                table.name, _LISTED, transaction.version(table.name).digest
            )


def readmit(lake: Lakehouse, table: Table, dates: Collection[date]) -> None:
    """Allow the next load to re-ingest withdrawn ``dates`` from the files in the feed at that time."""
    with layer_transaction(
        lake, S.BRONZE, f"Readmit {len(dates)} deliveries to {table.name}"
    ) as transaction:
        withdrawn_dates = get_excluded_days(transaction.version(table), DATE_COLUMN)
        if invalid_dates := set(dates) - withdrawn_dates:
            raise CatalogConstraintError(
                f"these days are not withdrawn: {', '.join(sorted(map(str, invalid_dates)))}"
            )
        transaction.delete(ledger_table(table), _is_delivered_on(dates))
        if rejected_deliveries_table(table).name in transaction.tables:
            transaction.delete(
                rejected_deliveries_table(table).name, _is_delivered_on(dates)
            )
        set_excluded_days(
            transaction, table, DATE_COLUMN, withdrawn_dates.difference(dates)
        )


def _read_known_deliveries(transaction: Transaction, table: Table) -> DataFrame:
    """Read the ledger, adding placeholder entries for dates loaded by other jobs since it was written."""
    ledger_df = transaction.read(ledger_table(table))
    version = transaction.version(table)
    if not version.parts or version.marks.get(_LISTED) == version.digest:
        return ledger_df
    untracked_df = _anti_join(
        _read_received_rows(transaction, table).select(DATE_COLUMN).distinct(),
        ledger_df,
        DATE_COLUMN,
    )
    placeholders = dict.fromkeys((FILE_NAME, FILE_STAMP, _CONTENT), F.lit(_UNKNOWN))
    return ledger_df.unionByName(materialize(untracked_df.withColumns(placeholders)))


def _fingerprint_deliveries(feed: DataFrame, table: Table) -> DataFrame:
    """Compute a content digest per file and date. Rows without a source file use the digest as their file stamp."""
    # Sum the hashes in three bit slices so that only the totals need slow decimal arithmetic.
    bit_slices = {
        0: "_hash & 4194303",
        22: "shiftright(_hash, 22) & 4194303",
        44: "shiftright(_hash, 44)",
    }
    hash_sum_sql = " + ".join(
        f"CAST(sum({bits}) AS DECIMAL(20, 0)) * {1 << shift}BD"
        for shift, bits in bit_slices.items()
    )
    digest = F.expr(f"concat_ws(':', count(*), {hash_sum_sql}) AS {_CONTENT}")
    hashed_df = feed.withColumn("_hash", F.expr(row_hash(table.columns)))
    digests_df = hashed_df.groupBy(
        *(name for name in _ENTRY if name in feed.columns)
    ).agg(digest)
    return (
        digests_df
        if FILE_STAMP in feed.columns
        else digests_df.withColumn(FILE_STAMP, F.col(_CONTENT))
    )


def _classify_deliveries(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add a ``state`` column classifying each file and date as new, unchanged or possibly overlapping stored rows."""
    previous_df = ledger_df.toDF(*(f"old_{name}" for name in ledger_df.columns))
    same_file = f"old_{FILE_NAME} = {FILE_NAME}"
    # Ledger entries may also be full URIs that end in the file name.
    uri_matches = f"contains(old_{FILE_NAME}, ':/') AND endswith(old_{FILE_NAME}, '/' || {FILE_NAME})"
    unknown_file = f"'{_UNKNOWN}' IN (old_{FILE_NAME}, {FILE_NAME})"
    may_overlap = f"old_{DATE_COLUMN} <=> {DATE_COLUMN} AND ({same_file} OR {uri_matches} OR {unknown_file})"
    state_sql = f"""CASE WHEN count(old_{FILE_NAME}) = 0 THEN '{_NEW}'
        WHEN bool_or({same_file} AND old_{_CONTENT} = {_CONTENT}) THEN '{_SAME}' ELSE '{_DOUBTFUL}' END AS state"""
    return (
        incoming_df.join(previous_df, F.expr(may_overlap), "left")
        .groupBy(*incoming_df.columns)
        .agg(F.expr(state_sql))
    )


def _get_new_rows(
    transaction: Transaction,
    table: Table,
    feed: DataFrame,
    pending_df: DataFrame,
    overlap_dates: Collection[date | None],
) -> DataFrame:
    """Return the rows of new files and dates, plus rows for ``overlap_dates`` that are not already stored."""
    if (
        not transaction.version(ledger_table(table)).parts
        and not transaction.version(table).parts
    ):
        return feed.select(*table.columns)
    new_entries_df = pending_df.filter(F.col("state") == _NEW)
    new_df = _null_safe_join(
        feed.filter(~_is_delivered_on(overlap_dates)),
        new_entries_df,
        "left_semi",
        DATE_COLUMN,
        FILE_NAME,
    ).select(*table.columns)
    if not overlap_dates:
        return new_df
    overlap_df = feed.filter(_is_delivered_on(overlap_dates)).select(*table.columns)
    return new_df.union(
        overlap_df.exceptAll(
            _read_received_rows(transaction, table).filter(
                _is_delivered_on(overlap_dates)
            )
        )
    )


def _quarantine_failed_deliveries(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    audit: AuditConfig,
    existing_dates: Collection[date],
) -> DataFrame:
    """Record the check results, quarantine rejected deliveries and return the remaining rows.

    The checks include earlier files for the same date. If that date is now rejected, their rows are removed from bronze.
    """
    combined_df = (
        df.union(
            _read_received_rows(transaction, table).filter(
                _is_delivered_on(existing_dates)
            )
        )
        if existing_dates
        else df
    )
    with materialized(
        run_checks(
            combined_df.filter(F.col(DATE_COLUMN).isNotNull()),
            audit.checks,
            by=[DATE_COLUMN],
        )
    ) as results_df:
        add_results(transaction, table.name, results_df)
        rejected_dates = _collect_dates(results_df.filter(_is_critical_failure(audit)))
    if not rejected_dates:
        return df
    quarantine_df = df.filter(_is_delivered_on(rejected_dates))
    if rollback_dates := set(rejected_dates).intersection(existing_dates):
        for name in _find_dated_tables(
            transaction, table.name, rejects_table_name(table)
        ):
            quarantine_df = quarantine_df.union(
                transaction.read(name)
                .filter(_is_delivered_on(rollback_dates))
                .select(*table.columns)
            )
            transaction.delete(name, _is_delivered_on(rollback_dates))
    transaction.append(rejected_deliveries_table(table), quarantine_df)
    return df.filter(~_is_delivered_on(rejected_dates))


def _read_received_rows(transaction: Transaction, table: Table) -> DataFrame:
    """Read all received rows that were not withdrawn, including rejected rows and quarantined deliveries."""
    names = _find_dated_tables(
        transaction,
        table.name,
        rejects_table_name(table),
        rejected_deliveries_table(table).name,
    )
    return reduce(
        DataFrame.union,
        (transaction.read(name).select(*table.columns) for name in names),
    )


def _find_dated_tables(transaction: Transaction, *names: str) -> list[str]:
    """Filter ``names`` to the tables that exist and have a delivery date column."""
    return [
        name
        for name in names
        if name in transaction.tables
        and DATE_COLUMN in transaction.tables[name].table.columns
    ]


def _is_critical_failure(audit: AuditConfig) -> Column:
    return (
        (F.col("check_name") == "no_nulls")
        & F.col("column_name").isin(*audit.vital)
        & ~F.col("passed")
    )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, how: str, *join_keys: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality."""
    right_keys_df = right_df.selectExpr(
        *(f"{name} AS other_{name}" for name in join_keys)
    )
    return left_df.join(
        right_keys_df,
        F.expr(" AND ".join(f"{name} <=> other_{name}" for name in join_keys)),
        how,
    )


def _anti_join(left_df: DataFrame, right_df: DataFrame, *join_keys: str) -> DataFrame:
    return _null_safe_join(left_df, right_df, "left_anti", *join_keys)


def _collect_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct delivery dates. The driver gets one value per date, regardless of row or file count."""
    return [
        delivery_date
        for (delivery_date,) in df.select(DATE_COLUMN).distinct().collect()
    ]


def _is_delivered_on(dates: Collection[date | None]) -> Column:
    return is_date_in(DATE_COLUMN, dates)
