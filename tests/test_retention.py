"""Test bitmap-based customer retention against a reference implementation using Python sets."""

from collections import defaultdict
from datetime import date

from tests import models
from tests.support import (
    assert_rows_equal,
    get_parquet_mtimes,
    create_df,
    get_executed_plan,
    unreadable,
)
from tests.test_layers import LATER, order
from tierlake import schemas as S
from tierlake.plans import daily, retention, silver
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import ORDER_FEED


def reference_retention(activity):
    customers_by_month, seen = defaultdict(set), set()
    for customer_id, order_date in activity:
        customers_by_month[order_date.year * 12 + order_date.month - 1].add(customer_id)
    for month_index, active in sorted(customers_by_month.items()):
        previous = customers_by_month.get(month_index - 1, set())
        segments = (
            active,
            active - seen,
            active & previous,
            active & seen - previous,
            previous - active,
            seen | active,
        )
        yield month_index // 12, month_index % 12 + 1, *map(len, segments)
        seen = seen | active


def reference_cohorts(activity, horizon):
    customers_by_month, seen = defaultdict(set), set()
    for customer_id, order_date in activity:
        customers_by_month[order_date.year * 12 + order_date.month - 1].add(customer_id)
    for month_index, active in sorted(customers_by_month.items()):
        cohort, seen = active - seen, seen | active
        for offset in range(horizon + 1):
            if cohort and month_index + offset in customers_by_month:
                retained = len(cohort & customers_by_month[month_index + offset])
                yield month_index // 12, month_index % 12 + 1, offset, len(
                    cohort
                ), retained, retained / len(cohort)


def test_retention_handles_multiple_buckets_year_boundary_and_month_gaps(spark, lake):
    orders_df = spark.range(160_000).selectExpr(
        "string(id) AS order_id",
        "IF(id % 3 = 0, 'HOT', string(pmod(hash(id), 150000))) AS customer_id",
        "make_timestamp_ntz(2023, 10, 1, 0, 0, 0) + make_ym_interval(0, IF(id < 3, 4, id % 5 + id % 5 div 4 * 2))"
        " AS order_date",
        "1D AS total_amount",
        "'ok' AS status",
        "order_date AS created_at",
    )
    silver.store(lake, silver.ORDERS, orders_df, RUN_TIME)
    retention.refresh_retention(lake, RUN_TIME)
    activity = orders_df.select("customer_id", "order_date").collect()
    bitmaps_df = lake.read(retention.MONTHLY_CUSTOMERS, S.GOLD)
    assert_rows_equal(
        lake.read(S.CUSTOMER_RETENTION, S.GOLD), reference_retention(activity)
    )
    assert bitmaps_df.select("bucket").distinct().count() == 3
    for horizon in (0, 4):
        assert_rows_equal(
            retention.cohorts(bitmaps_df, horizon), reference_cohorts(activity, horizon)
        )
    assert "Join" not in get_executed_plan(retention.cohorts(bitmaps_df))


def test_daily_runs_refresh_retention_and_read_only_changed_months(
    spark, lake, tmp_path
):
    def assert_retention_matches(orders):
        expected = reference_retention(row[1:3] for row in models.silver_orders(orders))
        assert_rows_equal(lake.read(S.CUSTOMER_RETENTION, S.GOLD), expected)

    initial_orders = [
        order(key, 1.0, 1, 1, key[0], int(key[1]))
        for key in ("a1", "a2", "a4", "b1", "b3")
    ]
    daily.run_daily(lake, create_df(spark, initial_orders, ORDER_FEED), None, RUN_TIME)
    retention.refresh_retention(lake, RUN_TIME)
    heads = lake.catalog.refs()
    retention.refresh_retention(lake, LATER)
    assert lake.catalog.refs() == heads

    # Write off the only March order and add a February order from a new customer.
    all_orders = [
        *initial_orders,
        order("b3", 0.0, 2, 2, "b", 3),
        order("c2", 1.0, 1, 2, "c", 2),
    ]
    daily.run_daily(lake, create_df(spark, all_orders, ORDER_FEED), None, LATER)
    assert_retention_matches(all_orders)
    lake.rollback(S.GOLD, heads[S.GOLD].commit_id)
    with unreadable(
        [
            file
            for file in get_parquet_mtimes(tmp_path)
            if "month=1/" in file or "month=4/" in file
        ]
    ):
        retention.refresh_retention(lake, LATER)
    assert_retention_matches(all_orders)
    daily.withdraw_orders(lake, [date(2024, 8, 2)], LATER)
    assert_retention_matches(initial_orders)
