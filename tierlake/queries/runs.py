"""Scheduled pipeline runs: quality audits, delivery rollback, file lineage and run history."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.plans import daily, run_log
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import (
    CUSTOMER_FEED,
    ORDER_CSV_LINES,
    ORDER_FEED,
    read_feed,
    read_source,
)
from tierlake.warehouse import Lakehouse

RUN_STARTS = (date(2024, 1, 1), date(2024, 7, 1), date(2024, 12, 1))
AUDITED_RUN_STARTS = (date(2024, 12, 1), date(2024, 12, 16))
BAD_DELIVERIES = tuple(date(2024, 11, 29) + timedelta(days) for days in range(4))


def medallion_audited_daily_run(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = AUDITED_RUN_STARTS
) -> DataFrame:
    """Return each delivery's run number, refused and degraded flags, bronze row count and post-run gold totals."""
    lake = Lakehouse.temporary(spark)
    date_col = S.DELIVERED_ON
    run_reports = []
    for run_no, feed in enumerate(
        _iter_cumulative_feeds(read_feed(spark, data_dir, ORDER_FEED), starts), 1
    ):
        audit_results = daily.run_audited(lake, feed, None, RUN_TIME)
        gold = lake.read(S.ORDER_ANALYTICS, S.GOLD)
        totals = {
            "gold_orders": gold.agg(
                F.coalesce(F.sum("total_orders"), F.lit(0))
            ).scalar(),
            "gold_revenue": gold.agg(
                F.coalesce(F.sum("total_revenue"), F.lit(0.0))
            ).scalar(),
        }
        run_reports.append(
            audit_results.withColumns({"run_no": F.lit(run_no), **totals})
        )
    bronze_counts = lake.read(S.ORDERS_BRONZE, S.BRONZE).groupBy(date_col).count()
    bronze_rows = F.coalesce("count", F.lit(0)).alias("bronze_rows")
    report = reduce(DataFrame.union, run_reports).join(bronze_counts, date_col, "left")
    return report.select(
        date_col,
        "run_no",
        "refused",
        "degraded",
        bronze_rows,
        "gold_orders",
        "gold_revenue",
    )


def medallion_delivery_withdrawal(
    spark: SparkSession, data_dir: str, days: Sequence[date] = BAD_DELIVERIES
) -> DataFrame:
    """Load all deliveries, roll back those on ``days`` and return the silver orders that change."""
    lake = Lakehouse.temporary(spark)
    daily.run_daily(lake, read_feed(spark, data_dir, ORDER_FEED), None, RUN_TIME)
    return daily.withdraw_orders(lake, days, RUN_TIME)


def gold_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue that each source file contributes to each monthly gold aggregate."""
    lake = Lakehouse.temporary(spark)
    daily.run_with_lineage(
        lake, read_source(spark, data_dir, ORDER_CSV_LINES), RUN_TIME
    )
    return lake.read(S.ORDER_LINEAGE, S.GOLD)


def warehouse_run_history(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = RUN_STARTS
) -> DataFrame:
    """Return change counts per run for each of the six layer tables, derived from their version history."""
    lake = Lakehouse.temporary(spark)
    snapshots = (
        _iter_cumulative_feeds(read_feed(spark, data_dir, feed), starts)
        for feed in (ORDER_FEED, CUSTOMER_FEED)
    )
    for run_index, feeds in enumerate(zip(*snapshots)):
        daily.run_daily(lake, *feeds, RUN_TIME + timedelta(run_index))
    return run_log.run_history(lake)


def silver_row_blame(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = RUN_STARTS
) -> DataFrame:
    """Return the first and last run that changed each silver order, with its change count and last change type."""
    lake = Lakehouse.temporary(spark)
    for run_index, feed in enumerate(
        _iter_cumulative_feeds(read_feed(spark, data_dir, ORDER_FEED), starts)
    ):
        daily.run_daily(lake, feed, None, RUN_TIME + timedelta(run_index))
    change_summary = run_log.blame_runs(lake, S.ORDERS_SILVER.name, S.SILVER)
    return change_summary.select(
        "order_id", "last_run_no", "first_run_no", "change_count", "last_change"
    )


def _iter_cumulative_feeds(
    feed: DataFrame, starts: Sequence[date]
) -> Iterator[DataFrame]:
    """Yield the rows delivered before each date in ``starts``, followed by the full feed."""
    for start in starts:
        yield feed.filter(F.col(S.DELIVERED_ON) < start)
    yield feed
