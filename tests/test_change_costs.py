"""Tests that incremental updates rewrite few files and downstream consumers read only the changed rows."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import get_parquet_mtimes, create_df, rows_of, unreadable
from tests.test_layers import LATER, assert_layers_match, order
from tierlake import Table
from tierlake import schemas as S
from tierlake.plans import daily, deliveries, incremental, silver
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED
from tierlake.warehouse.changes import read_change_feed
from tierlake.warehouse.merging import diff


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_daily_run_rewrites_few_files_and_consumers_read_only_changed_rows(
    spark, lake, tmp_path
):
    def make_order_version(i, amount, day):
        order_date = datetime(2024, 1, 1) + timedelta(hours=i)
        return (
            f"O{i}",
            "C1",
            order_date,
            amount,
            "ok",
            datetime(2024, 12, day),
            date(2024, 12, day),
        )

    lake.create_branch(S.SILVER)
    lake.create_table(S.ORDERS_SILVER_BY_MONTH.with_files(rows_per_file=100), S.SILVER)
    raw_orders = [make_order_version(i, float(i % 100), 1) for i in range(3000)]
    daily.run_daily(lake, create_df(spark, raw_orders, ORDER_FEED, 3), None, RUN_TIME)
    initial_files = {
        file for file in get_parquet_mtimes(tmp_path) if "/orders_silver" in file
    }
    assert count_parquet_rows(initial_files) == 3000

    # Update ten recent orders, insert twenty new ones, and invalidate an old one by zeroing its amount.
    raw_orders += [
        *(make_order_version(i, 500.0, 2) for i in range(2990, 3020)),
        make_order_version(7, 0.0, 2),
    ]
    deliveries.ingest_new(
        lake, S.DATED_ORDERS_BRONZE, create_df(spark, raw_orders, ORDER_FEED)
    )
    incremental.refresh_silver(lake, silver.ORDERS_BY_MONTH, LATER)
    all_files = {
        file for file in get_parquet_mtimes(tmp_path) if "/orders_silver" in file
    }
    assert count_parquet_rows(all_files - initial_files) <= 3 * 100 + 2 * 31
    with unreadable([file for file in all_files if "_group=changes" not in file]):
        incremental.refresh_order_analytics(lake, LATER)
    assert_layers_match(lake, raw_orders)
    commit_ids = [commit.commit_id for commit in lake.catalog.log(S.SILVER)][::-1]
    assert (
        read_change_feed(lake, S.ORDERS_SILVER_BY_MONTH, commit_ids).count()
        == 2970 + 2 * 10 + 20 + 1
    )


def test_incremental_deduplication_breaks_ties_on_raw_status(spark, lake):
    # The raw status "Z" sorts before "a", but would sort after it once lowercased.
    raw_orders = [
        order("tied", 1.0, 1, 1, status="Z"),
        order("tied", 1.0, 1, 2, status="a"),
    ]
    raw_orders += [order("tied", 1.0, 1, 3, status="B")]
    for count, expected_status in ((1, "z"), (2, "z"), (3, "b")):
        daily.run_daily(
            lake, create_df(spark, raw_orders[:count], ORDER_FEED), None, RUN_TIME
        )
        assert rows_of(lake.read(S.ORDERS_SILVER, S.SILVER), "status") == [
            (expected_status,)
        ]


def test_single_customer_upsert_rewrites_one_file(spark, lake, tmp_path):
    def make_customers_df(ids, day):
        rows = [
            (f"C{i}", "Made Up", "a@b.test", RUN_TIME, True, date(2024, 1, day))
            for i in ids
        ]
        return create_df(spark, rows, CUSTOMER_FEED)

    lake.create_branch(S.SILVER)
    lake.create_table(S.CUSTOMERS_CURRENT.with_files(rows_per_file=50), S.SILVER)
    assert (
        incremental.upsert_current_customers(lake, make_customers_df(range(500), 1))
        == 500
    )
    initial_files = get_parquet_mtimes(tmp_path)
    assert incremental.upsert_current_customers(lake, make_customers_df([7], 2)) == 1
    assert (
        count_parquet_rows(get_parquet_mtimes(tmp_path).keys() - initial_files.keys())
        == 50 + 2
    )
    assert lake.read(S.CUSTOMERS_CURRENT, S.SILVER).count() == 500


def test_bulk_inserts_are_written_once_alongside_updates(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "BULK_KEYS", 10, raising=False)
    raw_orders = [
        order("edited", 1.0, 1, 1),
        order("gone", 1.0, 1, 1),
        order("back", 0.0, 1, 1),
    ]
    daily.run_daily(lake, create_df(spark, raw_orders, ORDER_FEED), None, RUN_TIME)
    raw_orders += [
        order("edited", 2.0, 2, 2),
        order("gone", 0.0, 2, 2),
        order("back", 3.0, 2, 2),
    ]
    raw_orders += [order(f"new {i}", float(i), 2, 2) for i in range(20)]
    daily.run_daily(lake, create_df(spark, raw_orders, ORDER_FEED), None, LATER)
    assert_layers_match(lake, raw_orders)
    assert (
        count_parquet_rows(
            file
            for file in get_parquet_mtimes(tmp_path)
            if "/orders_silver/" in file and "=changes" in file
        )
        == 3
    )
