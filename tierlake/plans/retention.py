"""Exact monthly counts of new, retained, returning and churned customers, and their cohorts, from stored bitmaps.

Each customer gets a stable surrogate key, and a month's active customers are stored as bitmaps over those keys.
A bitmap covers one *bucket* of 32,768 keys, so a month of any size is split into small rows, and each
bucket is compared across months independently. All counts are derived from the cardinalities of unions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.operators.ordering import with_position
from tierlake.plans.lineage import (
    PendingChanges,
    get_pending_changes,
    record_sources,
    pin_source,
)
from tierlake.scratch import materialized
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.transaction import Transaction

CUSTOMER_NUMBERS = Table.declare(
    "customer_numbers", {"customer_id": S.STRING, "number": S.LONG}, key=["customer_id"]
)
MONTHLY_CUSTOMERS = Table.declare(
    "monthly_customers",
    {"year": S.INT, "month": S.INT, "bucket": S.LONG, "members": S.BINARY},
    key=["year", "month", "bucket"],
)

COHORT_MONTHS = 12

_MONTH_INDEX_SQL = "year * 12 + month"


def refresh_retention(
    lake: Lakehouse, run_time: datetime, marks: Mapping[str, str] | None = None
) -> None:
    """Refresh the monthly bitmaps and the gold retention table from the silver orders in one commit.

    Only months with changed orders are reread. A customer is active in a month if they placed
    an order of any status in that month.
    """
    lake.create_branch(S.GOLD)
    pending = get_pending_changes(
        lake, MONTHLY_CUSTOMERS, S.GOLD, pin_source(lake, S.ORDERS_SILVER, S.SILVER)
    )
    if pending.is_empty:
        return
    with lake.transaction(
        S.GOLD, f"Update {S.CUSTOMER_RETENTION.name} as of {run_time}"
    ) as transaction:
        _rebuild_monthly_sets(
            transaction, pending.source.read(), _in_changed_month(pending)
        )
        transaction.replace(
            S.CUSTOMER_RETENTION, compute_retention(transaction.read(MONTHLY_CUSTOMERS))
        )
        for table in (MONTHLY_CUSTOMERS, S.CUSTOMER_RETENTION):
            record_sources(transaction, table, [pending.source], marks)


def compute_retention(bitmaps_df: DataFrame) -> DataFrame:
    """Return the active customer count and retention metrics for each month that has a bitmap.

    *New* customers were never active before, *retained* ones were active in the previous calendar month,
    and the rest are *returning*. *Lost* (churned) customers were active in the previous month but not this one.
    """
    bucket_window = Window.partitionBy("bucket").orderBy(F.expr(_MONTH_INDEX_SQL))

    def count_union(start: int, end: int) -> Column:
        return F.bitmap_count(
            F.bitmap_or_agg("members").over(bucket_window.rangeBetween(start, end))
        )

    active_count = F.bitmap_count("members")
    unbounded = Window.unboundedPreceding
    counts = {
        "active": active_count,
        "new": count_union(unbounded, 0) - count_union(unbounded, -1),
        "retained": active_count + count_union(-1, -1) - count_union(-1, 0),
    }
    monthly_df = (
        bitmaps_df.withColumns(counts)
        .groupBy("year", "month")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    # Only one row per calendar month remains, so a single-partition window is safe.
    window_sql = f"OVER (PARTITION BY month IS NULL ORDER BY {_MONTH_INDEX_SQL}"
    return monthly_df.selectExpr(
        "year",
        "month",
        *(f"{name} AS {name}_customers" for name in counts),
        "active - new - retained AS returning_customers",
        f"coalesce(sum(active) {window_sql} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) - retained AS lost_customers",
        f"sum(new) {window_sql}) AS customers_to_date",
    )


def cohorts(bitmaps_df: DataFrame, horizon: int = COHORT_MONTHS) -> DataFrame:
    """Count the customers in each first-order cohort who are active 0 to ``horizon`` calendar months later.

    A month without new customers has no cohort, and a month without orders is omitted. Orders are not
    scanned: a cohort's inactive count is the number of members it adds to the union of all earlier
    customers and those active in the later month.
    """
    if horizon < 0:
        raise ValueError("the horizon must not be negative")
    bucket_window = Window.partitionBy("bucket").orderBy("month_no")

    def cumulative_union(end: int) -> Column:
        return F.bitmap_or_agg("members").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, end)
        )

    monthly_df = bitmaps_df.selectExpr(
        "bucket", "members", f"{_MONTH_INDEX_SQL} - 1 AS month_no"
    )
    cohort_sql = "struct(month_no AS cohort, before, through, false AS is_reported)"
    activity_sql = "struct(month_no - months_later AS cohort, members AS before, members AS through, true AS is_reported)"
    operands_df = (
        monthly_df.withColumns(
            {"before": cumulative_union(-1), "through": cumulative_union(0)}
        )
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
        .selectExpr(
            "bucket", "months_later", f"inline(array({cohort_sql}, {activity_sql}))"
        )
    )
    bucket_counts_df = operands_df.groupBy("bucket", "cohort", "months_later").agg(
        F.expr("sum(bitmap_count(through) - bitmap_count(before)) AS size"),
        F.expr(
            "bitmap_count(bitmap_or_agg(through)) - bitmap_count(bitmap_or_agg(before)) AS away"
        ),
        F.count_if("is_reported").alias("reports"),
    )
    totals_df = bucket_counts_df.groupBy("cohort", "months_later").agg(
        *(F.sum(c).alias(c) for c in ("size", "away", "reports"))
    )
    return totals_df.filter("size > 0 AND reports > 0").selectExpr(
        "int(cohort div 12) AS year",
        "cohort % 12 + 1 AS month",
        "months_later",
        "size AS cohort_customers",
        "size - away AS active_customers",
        "(size - away) / size AS active_share",
    )


def _in_changed_month(pending: PendingChanges) -> Column:
    """Return a predicate that prunes a scan to months with changed orders. Collects one index per month."""
    if pending.is_first:
        return F.lit(True)
    months = (
        DataFrame.union(*pending.rows())
        .selectExpr(_MONTH_INDEX_SQL)
        .distinct()
        .collect()
    )
    return F.expr(_MONTH_INDEX_SQL).isin([month for (month,) in months])


def _rebuild_monthly_sets(
    transaction: Transaction, orders: DataFrame, month_filter: Column
) -> None:
    """Rebuild the selected months' bitmaps. Deduplicates by customer and month before joining to avoid skew."""
    with materialized(
        orders.filter(month_filter).select("year", "month", "customer_id").distinct()
    ) as active_df:
        customer_count = int(transaction.version(CUSTOMER_NUMBERS).marks.get("size", 0))
        new_customers_df = active_df.select("customer_id").subtract(
            transaction.read(CUSTOMER_NUMBERS).select("customer_id")
        )
        new_keys_df = with_position(new_customers_df, ["customer_id"]).selectExpr(
            "customer_id", f"position + {customer_count + 1} AS number"
        )
        transaction.mark(
            CUSTOMER_NUMBERS,
            "size",
            customer_count + transaction.append(CUSTOMER_NUMBERS, new_keys_df),
        )
        members_df = active_df.join(transaction.read(CUSTOMER_NUMBERS), "customer_id")
        bitmaps_df = members_df.groupBy(
            "year", "month", F.bitmap_bucket_number("number").alias("bucket")
        ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
        transaction.replace(
            MONTHLY_CUSTOMERS,
            transaction.read(MONTHLY_CUSTOMERS).filter(~month_filter).union(bitmaps_df),
        )
