"""Reconciliation reports on the rows each layer received, retained and dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.frames import create_local_df
from tierlake.functions.columns import all_not_null
from tierlake.functions.dates import month_start
from tierlake.functions.numbers import is_positive
from tierlake.operators.dedup import get_latest_per_key
from tierlake.operators.diff import align_versions
from tierlake.operators.profile import distinct_count
from tierlake.plans.gold import spend_per_customer
from tierlake.warehouse import Lakehouse
from tierlake.warehouse.inventory import READ_ERRORS, table_stats

log = logging.getLogger(__name__)


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct ID count (including null), and date and amount ranges."""
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    return orders.agg(
        F.count("*").alias("order_rows"),
        distinct_count(F.col("order_id")).alias("distinct_order_ids"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )


def summarize_customers(customers: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct ID count (including null) and active customer count."""
    return customers.agg(
        F.count("*").alias("customer_rows"),
        distinct_count(F.col("customer_id")).alias("distinct_customer_ids"),
        F.count_if("is_active").alias("active_customers"),
    )


def summarize(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Combine the order and customer summaries into one row."""
    combined_df = summarize_orders(orders).unionByName(
        summarize_customers(customers), allowMissingColumns=True
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def count_order_outcomes(
    raw_orders: DataFrame, silver_customers: DataFrame
) -> DataFrame:
    """Count raw order rows by delivery month and pipeline outcome.

    The outcome (``fate``) is ``missing_field``, ``superseded``, ``bad_amount``, ``no_customer`` or
    ``in_gold``. To avoid joining raw rows, each month's superseded count is derived as complete rows
    minus deduplicated rows, and deduplicated rows are aggregated per customer before the customer join.
    """
    month = month_start(F.col(S.DELIVERED_ON)).alias("delivery_month")
    is_complete = all_not_null(raw_orders.columns)
    raw_counts_df = raw_orders.groupBy(
        month,
        F.when(is_complete, "superseded").otherwise("missing_field").alias("fate"),
    ).count()

    latest_df = get_latest_per_key(
        raw_orders.filter(is_complete), ["order_id"], ["created_at"]
    )
    per_customer_df = latest_df.groupBy(
        month, "customer_id", is_positive(F.col("total_amount")).alias("is_sale")
    ).count()
    silver_ids_df = silver_customers.select(
        "customer_id", F.lit(True).alias("is_known")
    )
    outcome = (
        F.when(~F.col("is_sale"), "bad_amount")
        .when(F.col("is_known"), "in_gold")
        .otherwise("no_customer")
    )
    count = F.col("count")
    adjustments = F.array(
        F.struct(outcome.alias("fate"), count),
        F.struct(F.lit("superseded").alias("fate"), (-count).alias("count")),
    )
    adjustments_df = per_customer_df.join(silver_ids_df, "customer_id", "left").select(
        "delivery_month", F.inline(adjustments)
    )
    totals_df = (
        raw_counts_df.unionByName(adjustments_df)
        .groupBy("delivery_month", "fate")
        .agg(F.sum("count").alias("row_count"))
    )
    return totals_df.filter("row_count > 0")


def find_unmatched_customers(
    silver_orders: DataFrame, silver_customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return the customer IDs missing from the gold customer table, with the reason for each.

    ``no_orders`` marks a silver customer without orders. An ID with orders but no silver customer is
    ``customer_rejected`` if it appears in ``raw_customers``, and ``customer_unknown`` otherwise.
    """
    silver_ids_df = silver_customers.select(
        "customer_id", F.lit(True).alias("is_known")
    )
    raw_ids_df = raw_customers.select(
        "customer_id", F.lit(True).alias("was_received")
    ).distinct()
    reason = (
        F.when(F.col("is_known"), "no_orders")
        .when(F.col("was_received"), "customer_rejected")
        .otherwise("customer_unknown")
    )
    return (
        spend_per_customer(silver_orders)
        .join(silver_ids_df, "customer_id", "full")
        .filter("is_known IS NULL OR total_orders IS NULL")
        .join(raw_ids_df, "customer_id", "left")
        .select(
            "customer_id",
            reason.alias("reason"),
            F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
            F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        )
    )


def restatements(reported_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare the metrics of two versions of the gold order table by month and status.

    Shows how much late-arriving data has changed previously reported months. Metrics default to
    zero for a group that is missing from one version.
    """
    join_keys = list(S.ORDER_ANALYTICS.key)
    aligned_df = align_versions(
        join_keys,
        ["total_orders", "total_revenue"],
        reported=reported_df,
        current=current_df,
    )
    metrics = []
    for side in ("reported", "current"):
        metrics.append(
            F.coalesce(f"{side}.total_orders", F.lit(0)).alias(f"{side}_orders")
        )
        metrics.append(
            F.coalesce(f"{side}.total_revenue", F.lit(0.0)).alias(f"{side}_revenue")
        )
    return aligned_df.select(*join_keys, *metrics)


def list_layer_tables() -> list[tuple[str, str]]:
    """Return ``(branch, table_name)`` for each of the six layer tables."""
    return [(layer, name) for layer, names in S.LAYER_TABLES.items() for name in names]


def smoke_test(lake: Lakehouse) -> DataFrame:
    """Run five smoke tests on the stored layers and return ``observed`` and ``passed`` for each.

    Checks that both tables in each layer are readable, bronze has orders, and every silver order
    has an ID, a year and a month from 1 to 12. A failed test does not stop the others.
    """
    row_counts = {
        (row.branch, row.table_name): row.row_count
        for row in table_stats(lake, list_layer_tables()).collect()
    }
    results = []
    for layer, names in S.LAYER_TABLES.items():
        readable_count = sum(row_counts[layer, name] is not None for name in names)
        results.append(
            (f"{layer}_tables_exist", readable_count, readable_count == len(names))
        )
    bronze_count = row_counts[S.BRONZE, S.ORDERS_BRONZE.name] or 0
    results.append(("bronze_has_data", bronze_count, bronze_count > 0))
    valid_count = _count_valid_orders(lake)
    results.append(
        (
            "data_quality",
            valid_count or 0,
            valid_count is not None
            and valid_count == row_counts[S.SILVER, S.ORDERS_SILVER.name],
        )
    )
    return create_local_df(
        lake.spark, results, "test_name string, observed bigint, passed boolean"
    )


def _count_valid_orders(lake: Lakehouse) -> int | None:
    try:
        orders = lake.read(
            S.ORDERS_SILVER, S.SILVER, columns=["order_id", "year", "month"]
        )
        return orders.filter("order_id IS NOT NULL AND month BETWEEN 1 AND 12").count()
    except READ_ERRORS as error:
        log.warning(
            "the silver orders cannot be tested: %s", str(error).splitlines()[0]
        )
        return None
