"""Queries that build, update, read and reconcile the silver and gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.operators import ordering
from tierlake.plans import (
    audits,
    bronze,
    daily,
    deliveries,
    gold,
    incremental,
    medallion,
    retention,
    silver,
)
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED, read_feed, read_source
from tierlake.warehouse import MAIN, Lakehouse
from tierlake.warehouse.inventory import table_stats

_ORDER_COLUMNS = ["order_id", *S.ORDER_VALUE_FIELDS]


def silver_orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders from bronze: clean, deduplicate by order and add date part columns."""
    lake = Lakehouse.temporary(spark)
    bronze.ingest_rows(
        lake, S.DATED_ORDERS_BRONZE, read_source(spark, data_dir, ORDER_FEED)
    )
    silver.build(lake, silver.ORDERS, RUN_TIME)
    return lake.read(S.ORDERS_SILVER, S.SILVER)


def silver_customers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers from bronze: deduplicate by customer and add the email domain."""
    lake = Lakehouse.temporary(spark)
    bronze.ingest_rows(
        lake, S.DATED_CUSTOMERS_BRONZE, read_source(spark, data_dir, CUSTOMER_FEED)
    )
    silver.build(lake, silver.CUSTOMERS, RUN_TIME)
    return lake.read(S.CUSTOMERS_SILVER, S.SILVER)


def gold_order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of order count, revenue and average order value per month and status."""
    lake = _create_lake_with_silver_orders(spark, data_dir)
    gold.build(lake, gold.ORDER_ANALYTICS, RUN_TIME)
    return lake.read(S.ORDER_ANALYTICS, S.GOLD)


def gold_customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of order count, spend and average order value per customer."""
    lake = _create_lake_with_silver_orders(spark, data_dir)
    silver.store(
        lake, silver.CUSTOMERS, read_source(spark, data_dir, CUSTOMER_FEED), RUN_TIME
    )
    gold.build(lake, gold.CUSTOMER_ANALYTICS, RUN_TIME)
    return lake.read(S.CUSTOMER_ANALYTICS, S.GOLD)


def gold_email_domain_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of customers, orders and spend per email domain."""
    lake = Lakehouse.temporary(spark)
    sources = [
        _build_silver_orders(spark, data_dir),
        _build_silver_customers(spark, data_dir),
    ]
    gold.store(lake, gold.EMAIL_DOMAINS, sources, RUN_TIME)
    return lake.read(S.EMAIL_DOMAIN_ANALYTICS, S.GOLD)


def gold_quarterly_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of customers with orders, completed orders and their revenue per quarter."""
    lake = Lakehouse.temporary(spark)
    gold.store(
        lake,
        gold.QUARTERLY_COMPLETION,
        [_build_silver_orders(spark, data_dir)],
        RUN_TIME,
    )
    return lake.read(S.QUARTERLY_COMPLETION, S.GOLD)


def gold_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of new, retained, returning and churned customers from stored monthly customer sets."""
    lake = _create_lake_with_silver_orders(spark, data_dir)
    retention.refresh_retention(lake, RUN_TIME)
    return lake.read(S.CUSTOMER_RETENTION, S.GOLD)


def gold_customer_cohorts(
    spark: SparkSession, data_dir: str, horizon: int = retention.COHORT_MONTHS
) -> DataFrame:
    """Compute new-customer cohort retention over ``horizon`` months from stored monthly customer sets."""
    lake = _create_lake_with_silver_orders(spark, data_dir)
    retention.refresh_retention(lake, RUN_TIME)
    return retention.cohorts(lake.read(retention.MONTHLY_CUSTOMERS, S.GOLD), horizon)


def gold_join_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records dropped by the gold join: customers without orders and orders without a customer."""
    raw_customers = read_source(spark, data_dir, CUSTOMER_FEED)
    return audits.find_unmatched_customers(
        _build_silver_orders(spark, data_dir),
        _build_silver_customers(spark, data_dir),
        raw_customers,
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order rows by delivery month and the pipeline stage that dropped them, if any."""
    return audits.count_order_outcomes(
        read_source(spark, data_dir, ORDER_FEED),
        _build_silver_customers(spark, data_dir),
    )


def layer_smoke_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers once, then verify that their tables exist and sanity-check silver orders."""
    return audits.smoke_test(_create_lake_with_runs(spark, data_dir, 1))


def layer_table_stats(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Report the size of each layer table after repeated runs, and whether silver orders exist on main."""
    return table_stats(
        _create_lake_with_runs(spark, data_dir, runs),
        [*audits.list_layer_tables(), (MAIN, S.ORDERS_SILVER.name)],
    )


def medallion_daily_increment(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 12, 30), date(2024, 12, 31)),
) -> DataFrame:
    """Return gold order analytics after each daily run: one per cutoff, then one on the full feed.

    Each run receives the cumulative feed and detects which deliveries are new.
    """
    lake = Lakehouse.temporary(spark)
    feed = read_feed(spark, data_dir, ORDER_FEED)
    snapshots = []
    for run_no, cumulative_feed in enumerate(
        [*(_before(feed, cutoff) for cutoff in cutoffs), feed], 1
    ):
        daily.run_daily(lake, cumulative_feed, None, RUN_TIME)
        analytics = lake.read(S.ORDER_ANALYTICS, S.GOLD).drop("quarter", "created_at")
        snapshots.append(analytics.select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, snapshots)


def gold_customer_increment(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 30)
) -> DataFrame:
    """Build gold customer analytics from the deliveries before ``cutoff``, then refresh incrementally.

    The second run reads only the silver orders that the later deliveries changed.
    """
    lake = Lakehouse.temporary(spark)
    feeds = [read_feed(spark, data_dir, feed) for feed in (ORDER_FEED, CUSTOMER_FEED)]
    daily.run_daily(lake, *(_before(feed, cutoff) for feed in feeds), RUN_TIME)
    daily.run_daily(lake, *feeds, RUN_TIME)
    return lake.read(S.CUSTOMER_ANALYTICS, S.GOLD).drop("created_at")


def gold_restatements(
    spark: SparkSession, data_dir: str, reported_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Compare gold metrics as of ``reported_on`` with current values, for months closed by that date.

    The earlier version is tagged, and read back by time travel after gold has been rebuilt.
    """
    lake = Lakehouse.temporary(spark)
    feed = read_source(spark, data_dir, ORDER_FEED)
    tag = f"reported-{reported_on}"
    gold.store(
        lake,
        gold.ORDER_ANALYTICS,
        [silver.ORDERS.rows(_before(feed, reported_on), RUN_TIME)],
        RUN_TIME,
    )
    lake.create_tag(tag, S.GOLD)
    gold.store(
        lake, gold.ORDER_ANALYTICS, [silver.ORDERS.rows(feed, RUN_TIME)], RUN_TIME
    )
    closed_months_filter = (
        f"year * 12 + month < {reported_on.year * 12 + reported_on.month}"
    )
    return audits.restatements(
        *(
            lake.read(S.ORDER_ANALYTICS, ref, where=closed_months_filter)
            for ref in (tag, S.GOLD)
        )
    )


def silver_orders_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Return the silver inserts, updates and deletes caused by deliveries on or after ``cutoff``."""
    lake = Lakehouse.temporary(spark)
    feed = read_feed(spark, data_dir, ORDER_FEED)
    commit_ids = []
    for cumulative_feed in (_before(feed, cutoff), feed):
        deliveries.ingest_new(lake, S.DATED_ORDERS_BRONZE, cumulative_feed)
        incremental.refresh_silver(lake, silver.ORDERS_BY_MONTH, RUN_TIME)
        commit_ids.append(lake.catalog.resolve(S.SILVER).commit_id)
    return incremental.get_changes_between(
        lake, S.ORDERS_SILVER, *commit_ids, list(S.ORDER_VALUE_FIELDS)
    )


def customers_latest_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Upsert the customer feed in two batches split at ``cutoff`` and return the current customers."""
    lake = Lakehouse.temporary(spark)
    feed = read_source(spark, data_dir, CUSTOMER_FEED)
    for batch in (_before(feed, cutoff), feed.filter(F.col(S.DELIVERED_ON) >= cutoff)):
        incremental.upsert_current_customers(lake, batch)
    return lake.read(S.CUSTOMERS_CURRENT, S.SILVER)


def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    built_on: date = date(2024, 7, 1),
    year: int = 2024,
    month: int = 6,
) -> DataFrame:
    """Backfill one month with rows delivered on or after ``built_on`` and return monthly silver totals."""
    lake = Lakehouse.temporary(spark)
    feed = read_source(spark, data_dir, ORDER_FEED)
    silver.store(lake, silver.ORDERS_BY_MONTH, _before(feed, built_on), RUN_TIME)
    silver.backfill_month(lake, feed, year, month, RUN_TIME)
    grouped_orders = lake.read(S.ORDERS_SILVER, S.SILVER).groupBy(
        "year", "month", "status"
    )
    return grouped_orders.agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("total_revenue")
    )


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver orders partitioned by year and month and return per-partition statistics."""
    orders = _create_lake_with_silver_orders(
        spark, data_dir, silver.ORDERS_BY_MONTH
    ).read(S.ORDERS_SILVER, S.SILVER)
    return orders.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def silver_filtered_scan(
    spark: SparkSession,
    data_dir: str,
    where: str = "year = 2024 AND month = 1",
    columns: Sequence[str] = ("order_id", "total_amount", "status"),
) -> DataFrame:
    """Read silver orders with partition and column pruning."""
    lake = _create_lake_with_silver_orders(spark, data_dir, silver.ORDERS_BY_MONTH)
    return lake.read(S.ORDERS_SILVER, S.SILVER, where, columns)


def table_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` silver orders by ID, with the table's total row count."""
    orders = _create_lake_with_silver_orders(spark, data_dir).read(
        "orders_silver", S.SILVER, columns=_ORDER_COLUMNS
    )
    return ordering.preview(orders, ["order_id"], limit)


def orders_page(
    spark: SparkSession, data_dir: str, offset: int = 1000, length: int = 100
) -> DataFrame:
    """Return one page of silver orders by ID, without sorting or copying the whole table."""
    orders = _create_lake_with_silver_orders(spark, data_dir).read(
        S.ORDERS_SILVER, S.SILVER, columns=_ORDER_COLUMNS
    )
    return ordering.page(orders, ["order_id"], offset, length)


def orders_chunk_slices(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Split silver orders by ID into consecutive chunks for batch processing and summarize each chunk."""
    orders = _build_silver_orders(spark, data_dir).select("order_id", "total_amount")
    return (
        ordering.with_slice(orders, ["order_id"], size)
        .groupBy("row_offset")
        .agg(
            F.count("*").alias("row_count"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def _before(feed: DataFrame, day: date) -> DataFrame:
    return feed.filter(F.col(S.DELIVERED_ON) < day)


def _build_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.ORDERS.rows(read_source(spark, data_dir, ORDER_FEED), RUN_TIME)


def _build_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.CUSTOMERS.rows(read_source(spark, data_dir, CUSTOMER_FEED), RUN_TIME)


def _create_lake_with_silver_orders(
    spark: SparkSession, data_dir: str, layout: silver.SilverTransform = silver.ORDERS
) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    silver.store(lake, layout, read_source(spark, data_dir, ORDER_FEED), RUN_TIME)
    return lake


def _create_lake_with_runs(spark: SparkSession, data_dir: str, runs: int) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    orders, customers = (
        read_source(spark, data_dir, feed) for feed in (ORDER_FEED, CUSTOMER_FEED)
    )
    for _ in range(runs):
        medallion.run_from_rows(lake, orders, customers, RUN_TIME)
    return lake
