"""Tests for scheduled runs, using small deliveries with hand-computed expected results."""

import shutil
from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows_equal,
    get_parquet_mtimes,
    create_df,
    rows_of,
    unreadable,
    write_source,
)
from tests.test_layers import LATER, assert_layers_match, order
from tierlake import schemas as S
from tierlake.plans import bronze, daily, deliveries, run_log
from tierlake.quality.trend import QUALITY_HISTORY
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import ORDER_CSV_LINES, ORDER_FEED, read_feed

A = order("A", 1.0, 1, 1)
B = order("B", 2.0, 1, 1)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes a file to the order feed and returns the full feed as a DataFrame."""

    def write_feed_file(name, rows):
        write_source(
            tmp_path / f"landing/raw_orders.parquet/file={name}", ORDER_FEED, rows
        )
        return read_feed(spark, str(tmp_path / "landing"), ORDER_FEED).drop("file")

    return write_feed_file


def read_bronze_ids(lake):
    return [row[0] for row in rows_of(lake.read(S.ORDERS_BRONZE, S.BRONZE), "order_id")]


def test_loads_second_file_for_same_day_without_rescanning_bronze(lake, land, tmp_path):
    daily.run_daily(lake, land("first", [A]), None, RUN_TIME)
    resent_orders = [A, B, order("A", 3.0, 2, 1)]
    with unreadable(get_parquet_mtimes(tmp_path / "warehouse/ecommerce/orders_bronze")):
        feed_df = land("second", resent_orders)
        for _ in range(2):
            daily.run_daily(lake, feed_df, None, LATER)
    assert read_bronze_ids(lake) == ["A", "A", "A", "B"]
    assert_layers_match(lake, resent_orders)


def test_reingesting_delivery_loads_only_new_rows(spark, lake, land):
    def ingest(feed_df):
        return deliveries.ingest_new(lake, S.DATED_ORDERS_BRONZE, feed_df).loaded

    bronze.ingest_rows(lake, S.DATED_ORDERS_BRONZE, create_df(spark, [A], ORDER_FEED))
    assert [
        ingest(create_df(spark, rows, ORDER_FEED)) for rows in ([A, B], [A, B])
    ] == [1, 0]
    next_day_order = order("C", 1.0, 1, 2)
    assert [
        ingest(land("grows", rows))
        for rows in ([A, next_day_order], [A, next_day_order, next_day_order])
    ] == [1, 1]
    assert read_bronze_ids(lake) == ["A", "B", "C", "C"]


def test_audit_rejections_and_quality_history_persist_across_runs(lake, land):
    def run_audit(feed_df):
        return rows_of(daily.run_audited(lake, feed_df, None, RUN_TIME))

    first_batch = [A, B, order("X", 1.0, 1, 2, customer=None), order("Y", 1.0, 1, 2)]
    assert set(run_audit(land("first", first_batch))) == {
        (date(2024, 8, 1), False, False),
        (date(2024, 8, 2), True, True),
    }
    feed_df = land(
        "second", [order("Z", 1.0, 1, 2), order("C", 4.0, 1, 3), order("C", None, 1, 3)]
    )
    assert run_audit(feed_df) == [(date(2024, 8, 3), False, True)]
    refs_before = lake.catalog.refs()
    assert run_audit(feed_df) == [] and lake.catalog.refs() == refs_before
    assert (
        read_bronze_ids(lake) == ["A", "B", "C"]
        and lake.read("orders_bronze_refused", S.BRONZE).count() == 3
    )
    assert lake.read(QUALITY_HISTORY, S.BRONZE).count() == 3 * 5


def test_withdrawing_delivery_restores_superseded_records(lake, land):
    good_orders = [
        order("reverts", 1.0, 1, 1),
        order("returns", 2.0, 1, 1),
        order("resent", 3.0, 1, 1),
    ]
    bad_orders = [
        order("reverts", 9.0, 2, 2),
        order("returns", 0.0, 2, 2),
        order("resent", 3.0, 1, 2),
        order("goes", 4.0, 1, 2, month=1),
    ]
    feed_df = land("all", good_orders + bad_orders)
    daily.run_daily(lake, feed_df, None, RUN_TIME)
    lake.create_tag("before", S.SILVER)
    changes_df = daily.withdraw_orders(lake, [date(2024, 8, 2)], LATER).select(
        "order_id", "action", "total_amount"
    )
    assert_rows_equal(
        changes_df,
        [
            ("reverts", "revert", 1.0),
            ("returns", "restore", 2.0),
            ("goes", "remove", 4.0),
        ],
    )
    refs_before = lake.catalog.refs()
    assert daily.withdraw_orders(lake, [date(2024, 8, 2)], LATER).isEmpty()
    daily.run_daily(lake, feed_df, None, LATER)
    assert (
        lake.catalog.refs() == refs_before
        and lake.read(S.ORDERS_SILVER, "before").count() == 3
    )
    assert_layers_match(lake, good_orders)

    history_df = run_log.run_history(lake).filter("run_no = 2").drop("run_no")
    expected = [
        ("orders_bronze", 3, 0, None, 4),
        ("orders_silver", 3, 1, 1, 1),
        ("order_analytics", 1, 0, None, 1),
    ]
    assert_rows_equal(history_df, expected)
    blame_df = run_log.blame_runs(lake, "orders_silver", S.SILVER).select(
        "order_id", "first_run_no", "last_run_no", "last_change"
    )
    assert_rows_equal(
        blame_df,
        [
            ("reverts", 1, 2, "update"),
            ("returns", 2, 2, "insert"),
            ("resent", 1, 1, "insert"),
        ],
    )
    stages = lake.read(run_log.RUN_LOG, run_log.RUNS_BRANCH).collect()
    assert len(stages) == 6 and all(
        s.outcome == "done" and s.seconds > 0 and s.started_at > datetime(2025, 1, 3)
        for s in stages
    )


def test_withdrawn_delivery_is_skipped_until_readmitted(spark, lake, land):
    bad_order = order("bad", 999.0, 1, 2)
    later_order = order("later", 2.0, 1, 3)
    daily.run_daily(lake, land("grows", [A, bad_order]), None, RUN_TIME)
    daily.withdraw_orders(lake, [bad_order[-1]], RUN_TIME)
    assert bronze.ingest_rows(
        lake, S.ORDERS_BRONZE, create_df(spark, [bad_order], ORDER_FEED)
    ) == (0, 0)
    daily.run_daily(lake, land("grows", [A, bad_order, later_order]), None, LATER)
    assert_layers_match(lake, [A, later_order])

    corrected_order = order("bad", 9.0, 1, 2)
    deliveries.readmit(lake, S.ORDERS_BRONZE, [bad_order[-1]])
    daily.run_daily(lake, land("grows", [A, corrected_order, later_order]), None, LATER)
    assert read_bronze_ids(lake) == ["A", "bad", "later"]
    assert_layers_match(lake, [A, corrected_order, later_order])


def test_delivery_is_removed_from_all_layers_when_second_file_fails_audit(lake, land):
    accepted_orders = [
        order("Y", 1.0, 1, 2),
        order("A", 5.0, 2, 2),
        order("incomplete", None, 1, 2),
    ]
    daily.run_audited(lake, land("first", [A, *accepted_orders]), None, RUN_TIME)
    audit_df = daily.run_audited(
        lake, land("second", [order("X", 1.0, 1, 2, customer=None)]), None, LATER
    )
    assert rows_of(audit_df, "delivered_on", "refused") == [(date(2024, 8, 2), True)]
    assert (
        read_bronze_ids(lake) == ["A"]
        and lake.read("orders_bronze_rejects", S.BRONZE).isEmpty()
    )
    assert lake.read("orders_bronze_refused", S.BRONZE).count() == 4
    assert_layers_match(lake, [A])


def test_moved_landing_folder_loads_only_appended_rows_without_rescanning_bronze(
    spark, lake, tmp_path
):
    def ingest(folder):
        feed_df = read_feed(spark, str(tmp_path / folder), ORDER_FEED)
        return deliveries.ingest_new(lake, S.DATED_ORDERS_BRONZE, feed_df).loaded

    write_source(tmp_path / "landing", ORDER_FEED, [A, B])
    assert ingest("landing") == 2
    shutil.copytree(
        tmp_path / "landing",
        tmp_path / "new mount/landing",
        copy_function=shutil.copyfile,
    )
    with unreadable(get_parquet_mtimes(tmp_path / "warehouse/ecommerce/orders_bronze")):
        assert ingest("new mount/landing") == 0
        write_source(
            tmp_path / "new mount/landing", ORDER_FEED, [A, B, order("C", 1.0, 1, 2)]
        )
        assert ingest("new mount/landing") == 1
    assert read_bronze_ids(lake) == ["A", "B", "C"]


def test_lineage_traces_gold_to_source_files_and_loads_each_file_once(spark, lake):
    def make_csv_lines(file_name, *records):
        lines = [
            ",".join(S.ORDER_FIELDS),
            *(
                f"{key},C,2024-06-01T00:00:00,{amount},Ok,2024-07-0{day}T00:00:00"
                for key, amount, day in records
            ),
        ]
        return [
            (file_name, line_number, line) for line_number, line in enumerate(lines, 1)
        ]

    initial_lines = make_csv_lines(
        "b.csv", ("tied", 5, 1), ("old", 1, 1), ("stays", 2, 1)
    ) + make_csv_lines("bad.csv", ("x", "$1", 1))
    all_lines = initial_lines + make_csv_lines("a.csv", ("tied", 5, 1), ("old", 7, 2))
    counts = [
        daily.run_with_lineage(lake, create_df(spark, lines, ORDER_CSV_LINES), RUN_TIME)
        for lines in (initial_lines, all_lines)
    ]
    assert (
        counts == [(3, 1), (2, 1)]
        and lake.read("orders_bronze_refused_files", S.BRONZE).count() == 1
    )
    assert_rows_equal(
        lake.read(S.ORDER_LINEAGE, S.GOLD),
        [(2024, 6, "ok", "a.csv", 2, 12.0), (2024, 6, "ok", "b.csv", 1, 2.0)],
    )
    assert rows_of(
        lake.read(S.ORDER_ANALYTICS, S.GOLD), "total_orders", "total_revenue"
    ) == [(3, 14.0)]
