"""Test that rows with unique keys bypass the deduplication shuffles."""

from contextlib import contextmanager
from datetime import date

import pytest

from tests.support import assert_rows_equal, create_df, rows_of
from tests.test_layers import CUSTOMERS, LATER, ORDERS, assert_layers_match, order
from tierlake import Table
from tierlake import schemas as S
from tierlake.operators import narrowing
from tierlake.plans import daily, incremental
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED
from tierlake.warehouse.changes import blame


@pytest.mark.parametrize("slots", [64, narrowing.BITMAP_BITS])
def test_duplicate_keys_are_never_classified_as_unique(spark, slots):
    keys = [None, None, 1, 1, *range(2, 40)]
    first_df = create_df(spark, zip(keys), "id int", 3)
    second_df = create_df(spark, [(2,), (99,)], "id int")
    key_filter = narrowing.DuplicateKeyFilter.across(
        [first_df, second_df], ["id"], slots
    )
    unique_rows = rows_of(key_filter.lone(first_df))
    duplicate_candidates = rows_of(key_filter.repeated(first_df))
    assert_rows_equal(unique_rows + duplicate_candidates, zip(keys))
    assert unique_rows and not {(None,), (1,), (2,)} & set(unique_rows)


def test_only_orders_with_duplicate_keys_are_compared(spark, lake, monkeypatch):
    materialized_counts = []
    original_materialized = incremental.materialized

    @contextmanager
    def materialized_spy(df):
        with original_materialized(df) as materialized_df:
            materialized_counts.append(materialized_df.count())
            yield materialized_df

    monkeypatch.setattr(incremental, "BULK_KEYS", 10)
    monkeypatch.setattr(incremental, "materialized", materialized_spy)
    orders = [order(f"old {i}", float(i), 2, 1) for i in range(50)] + [
        order("old 5", 9.0, 3, 1)
    ]
    daily.run_daily(lake, create_df(spark, orders, ORDER_FEED), None, RUN_TIME)
    orders += [order(f"new {i}", float(i), 2, 2) for i in range(50)]
    orders += [
        order("old 0", 1.0, 3, 2),
        order("old 1", 0.0, 3, 2),
        order("old 2", 7.0, 1, 2),
    ]
    daily.run_daily(lake, create_df(spark, orders, ORDER_FEED), None, LATER)
    assert_layers_match(lake, orders)
    assert max(materialized_counts) <= 3
    assert rows_of(lake.read("orders_silver_dropped", S.SILVER), "order_id") == [
        ("new 0",),
        ("old 1",),
    ]


def test_bulk_load_of_dirty_feeds_matches_full_rebuild(spark, lake, monkeypatch):
    monkeypatch.setattr(incremental, "BULK_KEYS", 1)
    delivery_dates = sorted(row[-1] for row in ORDERS)
    for cutoff in (delivery_dates[len(delivery_dates) // 2], date.max):
        orders, customers = (
            [row for row in rows if row[-1] <= cutoff] for rows in (ORDERS, CUSTOMERS)
        )
        daily.run_daily(
            lake,
            create_df(spark, orders, ORDER_FEED, 3),
            create_df(spark, customers, CUSTOMER_FEED),
            RUN_TIME,
        )
    assert_layers_match(lake, ORDERS, CUSTOMERS)
