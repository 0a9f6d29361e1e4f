"""Scheduled jobs: the daily load, delivery withdrawal, and file ingestion with lineage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tierlake import schemas as S
from tierlake.plans import bronze, deliveries, incremental, retention, silver
from tierlake.plans.deliveries import AuditConfig
from tierlake.plans.medallion import Stage, StageResult, run_stages
from tierlake.quality.suites import bronze_order_checks
from tierlake.streaming.large_files import ingest_large_csv
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.transaction import LoadCounts

log = logging.getLogger(__name__)


def build_order_audit() -> AuditConfig:
    """Build the bronze order audit, which rejects a delivery with any null ``order_id`` or ``customer_id``."""
    return AuditConfig(bronze_order_checks(), vital=("order_id", "customer_id"))


def run_daily(
    lake: Lakehouse,
    orders: DataFrame,
    customers: DataFrame | None,
    run_time: datetime,
    audit: AuditConfig | None = None,
) -> list[StageResult]:
    """Ingest new deliveries and refresh silver and gold. ``audit`` applies only to orders."""
    load_orders = partial(
        deliveries.ingest_new, lake, S.DATED_ORDERS_BRONZE, orders, audit
    )
    stages = [Stage(S.BRONZE, S.ORDERS_BRONZE.name, load_orders)]
    stages += _build_order_stages(lake, run_time)
    if customers is not None:
        load_customers = partial(
            deliveries.ingest_new, lake, S.DATED_CUSTOMERS_BRONZE, customers, None
        )
        refresh_customers = partial(
            incremental.refresh_silver, lake, silver.CUSTOMERS, run_time
        )
        stages += [
            Stage(S.BRONZE, S.CUSTOMERS_BRONZE.name, load_customers),
            Stage(S.SILVER, S.CUSTOMERS_SILVER.name, refresh_customers),
        ]
    required_tables = [] if customers is None else [S.CUSTOMER_ANALYTICS]
    return run_stages(
        lake,
        stages + _build_extra_gold_stages(lake, run_time, *required_tables),
        run_time,
    )


def run_audited(
    lake: Lakehouse, orders: DataFrame, customers: DataFrame | None, run_time: datetime
) -> DataFrame:
    """Run the daily load with order quality checks. Return new or changed audit results and log any alerts."""
    audit = build_order_audit()
    previous_results_df = deliveries.get_audit_results(lake, S.ORDERS_BRONZE, audit)
    run_daily(lake, orders, customers, run_time, audit)
    new_results_df = deliveries.get_audit_results(
        lake, S.ORDERS_BRONZE, audit
    ).subtract(previous_results_df)
    alerts = (
        new_results_df.filter("refused OR degraded").orderBy(S.DELIVERED_ON).collect()
    )
    for status in ("refused", "degraded"):
        if dates := [str(alert.delivered_on) for alert in alerts if alert[status]]:
            log.error("%d deliveries were %s: %s", len(dates), status, ", ".join(dates))
    return new_results_df


def withdraw_orders(
    lake: Lakehouse, dates: Collection[date], run_time: datetime
) -> DataFrame:
    """Remove the order deliveries for ``dates`` from every layer. Earlier versions remain readable.

    Returns the affected silver orders with an ``action`` (``remove``, ``restore`` or ``revert``) and
    their new values, or their last values if removed. The dates stay excluded until readmitted.
    """
    before_commit = lake.catalog.resolve(S.SILVER).commit_id
    stages = [
        Stage(
            S.BRONZE,
            S.ORDERS_BRONZE.name,
            lambda marks: deliveries.withdraw(lake, S.ORDERS_BRONZE, dates),
        ),
        *_build_order_stages(lake, run_time),
        *_build_extra_gold_stages(lake, run_time),
    ]
    run_stages(lake, stages, run_time)
    after_commit = lake.catalog.resolve(S.SILVER).commit_id
    changes_df = incremental.get_changes_between(
        lake, S.ORDERS_SILVER, before_commit, after_commit, list(S.ORDER_VALUE_FIELDS)
    )
    return changes_df.replace(
        {"delete": "remove", "insert": "restore", "update": "revert"}, subset="action"
    )


def run_with_lineage(
    lake: Lakehouse, lines: DataFrame, run_time: datetime
) -> LoadCounts:
    """Process new order files through to gold, tracking each row's ``file_name``.

    The lineage table records each file's contribution to each monthly metric. Returns the
    counts of loaded records and rejected files.
    """
    return _run_from_files(
        lake,
        partial(bronze.ingest_new_csv_files, lake, S.ORDERS_BRONZE_WITH_LINEAGE, lines),
        run_time,
    )


def tail_order_export(
    lake: Lakehouse,
    path: str,
    run_time: datetime,
    dated: bool = False,
    finished: bool = False,
    **read_options,
) -> LoadCounts:
    """Ingest records appended to an order CSV file since the last run, and refresh silver, gold and lineage.

    Unless ``finished`` is set, the last record may be partially written. A ``dated`` file has a trailing
    ``delivered_on`` column. Passes ``read_options`` to ``ingest_large_csv`` and returns its counts.
    """
    table = S.DATED_ORDERS_BRONZE if dated else S.ORDERS_BRONZE
    load = partial(
        ingest_large_csv, lake, table, path, growing=not finished, **read_options
    )
    return _run_from_files(lake, load, run_time)


def _run_from_files(
    lake: Lakehouse, load: Callable[[], LoadCounts], run_time: datetime
) -> LoadCounts:
    counts = []
    bronze_stage = Stage(
        S.BRONZE, S.ORDERS_BRONZE.name, lambda marks: counts.append(load())
    )
    downstream_stages = _build_order_stages(lake, run_time) + _build_extra_gold_stages(
        lake, run_time, S.ORDER_LINEAGE
    )
    run_stages(lake, [bronze_stage, *downstream_stages], run_time)
    return counts[0]


def _build_order_stages(lake: Lakehouse, run_time: datetime) -> list[Stage]:
    refresh_orders = partial(
        incremental.refresh_silver, lake, silver.ORDERS_BY_MONTH, run_time
    )
    return [
        Stage(S.SILVER, S.ORDERS_SILVER.name, refresh_orders),
        Stage(
            S.GOLD,
            S.ORDER_ANALYTICS.name,
            partial(incremental.refresh_order_analytics, lake, run_time),
        ),
    ]


def _build_extra_gold_stages(
    lake: Lakehouse, run_time: datetime, *required_tables: Table
) -> list[Stage]:
    """Build stages for ``required_tables``, and for gold tables created by other jobs so they do not go stale."""
    refresh_jobs = {
        S.CUSTOMER_ANALYTICS.name: incremental.refresh_customer_analytics,
        S.ORDER_LINEAGE.name: incremental.refresh_order_lineage,
        S.CUSTOMER_RETENTION.name: retention.refresh_retention,
    }
    names = {table.name for table in required_tables}.union(
        lake.tables(S.GOLD) if S.GOLD in lake.catalog.refs() else ()
    )
    return [
        Stage(S.GOLD, name, partial(job, lake, run_time))
        for name, job in refresh_jobs.items()
        if name in names
    ]
