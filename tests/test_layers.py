"""Test end-to-end pipeline runs, failure recovery, and parity between incremental runs and full rebuilds."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests import awkward_data, models
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    rows_of,
    settings,
)
from tierlake import schemas as S
from tierlake.plans import (
    audits,
    bronze,
    daily,
    deliveries,
    gold,
    incremental,
    medallion,
    silver,
)
from tierlake.queries import RUN_TIME
from tierlake.sources.csv_files import write_csv
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED
from tierlake.warehouse.compaction import compact
from tierlake.warehouse.inventory import table_stats

ORDERS = awkward_data.orders(random.Random(5))
CUSTOMERS = awkward_data.customers(random.Random(5))
LATER = datetime(2025, 1, 2)


def order(
    order_id, amount, version, delivery_day, customer="C1", month=6, status="pending"
):
    order_date = datetime(2024, month, 1)
    created_at = datetime(2024, 7, version)
    return (
        order_id,
        customer,
        order_date,
        amount,
        status,
        created_at,
        date(2024, 8, delivery_day),
    )


def assert_layers_match(lake, orders, customers=None):
    assert_rows_equal(
        lake.read(
            S.ORDERS_SILVER, S.SILVER, columns=["order_id", *S.ORDER_VALUE_FIELDS]
        ),
        models.silver_orders(orders),
    )
    assert_rows_equal(
        lake.read(S.ORDER_ANALYTICS, S.GOLD).drop("created_at"),
        models.order_analytics(orders),
    )
    if customers is not None:
        expected = models.customer_analytics(orders, customers)
        assert_rows_equal(
            lake.read(S.CUSTOMER_ANALYTICS, S.GOLD).drop("created_at"), expected
        )


def sizes(lake):
    return [
        row.row_count for row in table_stats(lake, audits.list_layer_tables()).collect()
    ]


def test_rerun_from_csv_duplicates_rows_only_in_bronze(spark, lake, tmp_path):
    paths = [str(tmp_path / name) for name in ("orders", "customers")]
    write_csv(create_df(spark, ORDERS, ORDER_FEED, 3), paths[0])
    write_csv(create_df(spark, CUSTOMERS, CUSTOMER_FEED), paths[1])
    medallion.run_from_csv(lake, *paths, RUN_TIME, dated=True)
    initial_counts = sizes(lake)
    assert initial_counts[0] + lake.read(
        "orders_bronze_rejects", S.BRONZE
    ).count() == len(ORDERS)
    rejected_count = lake.read("customers_silver_rejects", S.SILVER).count()

    medallion.run_from_csv(lake, *paths, LATER, dated=True)
    assert sizes(lake) == [
        2 * initial_counts[0],
        2 * initial_counts[1],
        *initial_counts[2:],
    ]
    assert lake.read("customers_silver_rejects", S.SILVER).count() == rejected_count > 0
    assert_layers_match(lake, ORDERS, CUSTOMERS)
    for layer, timestamp_col in ((S.SILVER, "processed_at"), (S.GOLD, "created_at")):
        assert all(
            rows_of(lake.read(name, layer).select(timestamp_col).distinct())
            == [(LATER,)]
            for name in S.LAYER_TABLES[layer]
        )
    assert lake.tables() == [] and all(
        row.passed for row in audits.smoke_test(lake).collect()
    )


def test_failed_run_keeps_completed_stages_and_resumes_without_reingesting(spark, lake):
    stages = medallion.stages(
        lake,
        lambda: create_df(spark, ORDERS, ORDER_FEED),
        lambda: create_df(spark, CUSTOMERS, CUSTOMER_FEED),
        RUN_TIME,
    )
    stages_with_failure = [
        *stages[:3],
        replace(stages[3], run=lambda markers: 1 / 0),
        *stages[4:],
    ]
    with pytest.raises(
        medallion.StageFailedError, match="customers_silver"
    ) as exc_info:
        medallion.run_stages(lake, stages_with_failure, RUN_TIME)
    assert [result.outcome for result in exc_info.value.results] == ["done"] * 3 + [
        "failed"
    ] + ["not_run"] * 2
    counts_before = sizes(lake)
    assert counts_before[3:] == [None] * 3
    audit_results = {
        row.test_name: (row.observed, row.passed)
        for row in audits.smoke_test(lake).collect()
    }
    assert (
        audit_results["silver_tables_exist"],
        audit_results["gold_tables_exist"],
    ) == ((1, False), (0, False))

    results = medallion.run_stages(lake, stages, RUN_TIME, resume=True)
    assert [result.outcome for result in results] == ["skipped"] * 3 + ["done"] * 3
    assert sizes(lake)[:3] == counts_before[:3]
    assert_layers_match(lake, ORDERS, CUSTOMERS)


@pytest.mark.parametrize("options", [{"check_orders": True}, {"quarantine": False}])
def test_strict_run_fails_before_writing_bronze(spark, lake, options):
    stages = medallion.stages(
        lake,
        lambda: create_df(spark, ORDERS, ORDER_FEED),
        lambda: None,
        RUN_TIME,
        **options
    )
    with pytest.raises(medallion.StageFailedError, match="orders_bronze"):
        medallion.run_stages(lake, stages, RUN_TIME)
    assert lake.tables(S.BRONZE) == []
    assert not any(row.passed for row in audits.smoke_test(lake).collect())


def test_dated_and_undated_loads_share_table_and_dated_loads_reject_null_dates(
    spark, lake
):
    dated_rows = [order("dated", 1.0, 1, 1), (*order("no day", 1.0, 1, 1)[:-1], None)]
    undated_df = create_df(spark, [order("plain", 1.0, 1, 1)[:-1]], S.ORDERS_BRONZE)
    batches = undated_df, create_df(spark, dated_rows, ORDER_FEED), undated_df
    assert [bronze.ingest_rows(lake, S.ORDERS_BRONZE, df) for df in batches] == [
        (1, 0),
        (1, 1),
        (1, 0),
    ]
    bronze_df = lake.read(
        S.ORDERS_BRONZE, S.BRONZE, columns=["order_id", S.DELIVERED_ON]
    )
    assert_rows_equal(
        bronze_df, [("plain", None), ("dated", date(2024, 8, 1)), ("plain", None)]
    )


def test_silver_build_reports_input_and_output_row_counts(spark, lake):
    orders = [
        order("kept", 5.0, 1, 1),
        order("gone", 5.0, 1, 1),
        order("gone", 0.0, 2, 1),
    ]
    bronze.ingest_rows(
        lake, S.DATED_ORDERS_BRONZE, create_df(spark, orders, ORDER_FEED)
    )
    assert silver.build(lake, silver.ORDERS, RUN_TIME) == (3, 1, 0)


def test_daily_runs_match_full_rebuild_and_are_idempotent(spark, lake):
    for cutoff in (date(2024, 7, 1), date(2024, 12, 1), date(2025, 1, 1)):
        orders, customers = (
            [row for row in feed if row[-1] < cutoff] for feed in (ORDERS, CUSTOMERS)
        )
        feeds = create_df(spark, orders, ORDER_FEED), create_df(
            spark, customers, CUSTOMER_FEED
        )
        daily.run_daily(lake, *feeds, RUN_TIME)
        assert_layers_match(lake, orders, customers)
    refs_before = lake.catalog.refs()
    daily.run_daily(lake, *feeds, RUN_TIME)
    assert lake.catalog.refs() == refs_before
    daily.run_daily(lake, *feeds, LATER)
    assert all(
        lake.catalog.refs()[layer] == refs_before[layer] for layer in S.LAYER_TABLES
    )


def test_updates_preserve_unaffected_rows_and_survive_restart_and_compaction(
    spark, lake
):
    orders = [
        order("moves", 1e300, 2, 1),
        order("stays", 0.1, 1, 1),
        order("off", 3.0, 1, 1, month=2),
    ]
    orders += [order("dead", 0.0, 2, 1), order("far", 7.0, 1, 1, month=1)]
    daily.run_daily(lake, create_df(spark, orders, ORDER_FEED), None, RUN_TIME)

    orders += [
        order("moves", 2.0, 3, 3, month=5),
        order("off", 0.0, 2, 3),
        order("dead", 9.0, 1, 3),
    ]
    deliveries.ingest_new(
        lake, S.DATED_ORDERS_BRONZE, create_df(spark, orders, ORDER_FEED)
    )
    compact(lake, S.ORDERS_BRONZE, S.BRONZE)
    # Simulate the job stopping here, with late data for a missing delivery date arriving before the restart.
    orders += [order("moves", 8.0, 1, 2)]
    daily.run_daily(lake, create_df(spark, orders, ORDER_FEED), None, LATER)

    assert lake.read(S.ORDERS_BRONZE, S.BRONZE).count() == len(orders)
    assert_layers_match(lake, orders)
    processed_at_by_id = dict(
        lake.read(
            S.ORDERS_SILVER, S.SILVER, columns=["order_id", "processed_at"]
        ).collect()
    )
    assert processed_at_by_id == {"moves": LATER, "stays": RUN_TIME, "far": RUN_TIME}
    assert rows_of(
        lake.read(S.ORDER_ANALYTICS, S.GOLD, "month = 1", ["created_at"])
    ) == [(RUN_TIME,)]


def test_bronze_rollback_propagates_to_silver_and_gold(spark, lake):
    orders = [order("a", 1.0, 1, 1), order("a", 2.0, 2, 2), order("b", 3.0, 1, 2)]
    daily.run_daily(lake, create_df(spark, orders[:1], ORDER_FEED), None, RUN_TIME)
    lake.create_tag("good", S.BRONZE)
    daily.run_daily(lake, create_df(spark, orders, ORDER_FEED), None, RUN_TIME)
    lake.rollback(S.BRONZE, "good")
    daily.run_daily(lake, create_df(spark, [], ORDER_FEED), None, RUN_TIME)
    assert_layers_match(lake, orders[:1])


def test_backfill_overwrites_one_month_and_is_idempotent(spark, lake):
    initial_orders = [
        order("june", 1.0, 1, 1),
        order("leaves", 2.0, 1, 1),
        order("enters", 3.0, 1, 1, month=5),
    ]
    late_orders = [
        order("leaves", 2.0, 2, 2, month=7),
        order("enters", 4.0, 2, 2),
        order("late may", 5.0, 1, 2, month=5),
    ]
    silver.store(
        lake,
        silver.ORDERS_BY_MONTH,
        create_df(spark, initial_orders, ORDER_FEED),
        RUN_TIME,
    )
    may_partition = lake.version(S.ORDERS_SILVER, S.SILVER).parts[0]
    for _ in range(2):
        assert (
            silver.backfill_month(
                lake,
                create_df(spark, initial_orders + late_orders, ORDER_FEED),
                2024,
                6,
                RUN_TIME,
            )
            == 2
        )
        silver_df = lake.read(S.ORDERS_SILVER, S.SILVER, columns=["order_id", "month"])
        assert_rows_equal(silver_df, [("june", 6), ("enters", 6), ("enters", 5)])
    assert (
        may_partition.endswith("month=5")
        and may_partition in lake.version(S.ORDERS_SILVER, S.SILVER).parts
    )


def test_customer_upsert_is_independent_of_batching(spark, lake):
    incremental.upsert_current_customers(
        lake, create_df(spark, CUSTOMERS, CUSTOMER_FEED)
    )
    single_batch_rows = rows_of(lake.read(S.CUSTOMERS_CURRENT, S.SILVER))
    lake.rollback(S.SILVER, "main")
    for batch in (CUSTOMERS[30:], CUSTOMERS[:10], CUSTOMERS[10:30]):
        incremental.upsert_current_customers(
            lake, create_df(spark, batch, CUSTOMER_FEED)
        )
    assert (
        incremental.upsert_current_customers(
            lake, create_df(spark, CUSTOMERS[:10], CUSTOMER_FEED)
        )
        == 0
    )
    assert rows_of(lake.read(S.CUSTOMERS_CURRENT, S.SILVER)) == single_batch_rows


def test_gold_prunes_columns_and_aggregates_before_join(spark, lake):
    silver.store(lake, silver.ORDERS, create_df(spark, ORDERS, ORDER_FEED), RUN_TIME)
    silver.store(
        lake, silver.CUSTOMERS, create_df(spark, CUSTOMERS, CUSTOMER_FEED), RUN_TIME
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            gold.customer_analytics(
                *(lake.read(t, S.SILVER) for t in gold.CUSTOMER_ANALYTICS.sources)
            )
        )
    assert "ReadSchema: struct<customer_id:string,total_amount:double>" in plan
    assert (
        plan.index("SortMergeJoin") < plan.index("partial_sum")
        and plan.count("Exchange") == 2
    )
