import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_rows_equal, create_df, get_executed_plan, rows_of
from tierlake import Table
from tierlake import schemas as S
from tierlake.errors import QualityGateError
from tierlake.quality import checks, gates, rules, trend, volume
from tierlake.quality.suites import bronze_order_checks, delivery_checks
from tierlake.sources.landing import CHECK_RULES

COLUMNS = {
    "order_id": S.STRING,
    "customer_id": S.STRING,
    "total_amount": S.DOUBLE,
    S.DELIVERED_ON: S.DATE,
}
STRICT_TABLE = Table.declare("orders", COLUMNS)
NULLABLE_TABLE = Table.holding("orders", STRICT_TABLE.schema)
DAYS = [date(2024, 1, day) for day in range(1, 10)]


@pytest.fixture
def orders(spark):
    return lambda *ids: create_df(
        spark, [(order_id, "c", 1.0, DAYS[0]) for order_id in ids], STRICT_TABLE
    )


def test_quality_report_runs_all_checks_in_single_scan(spark, lake, orders):
    lake.append(NULLABLE_TABLE, orders("a", "a", "a", None, None))
    report_df = checks.quality_report(
        lake.read(NULLABLE_TABLE), bronze_order_checks(), "orders"
    )
    assert get_executed_plan(report_df).count("FileScan") == 1
    results = [
        (row.check_name, row.observed, row.passed, row.report_passed)
        for row in report_df.collect()
    ]
    expected = [
        ("row_count", 5, True),
        ("no_nulls", 2, False),
        ("no_nulls", 0, True),
        ("no_nulls", 0, True),
        ("unique", 3, False),
    ]
    assert results == [(*result, False) for result in expected]


def test_empty_table_fails_only_row_count_check(orders):
    assert [
        row.passed
        for row in checks.run_checks(orders(), bronze_order_checks()).collect()
    ] == [False] + [True] * 4


def test_checks_use_inclusive_bounds_and_ignore_nulls(spark):
    df = create_df(
        spark,
        [(0.0, "12"), (120.0, "\U0001f600"), (121.0, "1.5"), (NAN, None), (None, "")],
        "x double, s string",
    )
    suite = [
        checks.in_range("x", 0, 120),
        checks.in_range("x"),
        checks.max_length("s", 1),
        checks.castable_to("s", "int"),
    ]
    suite.append(checks.no_rows_match("negative", F.col("x") < 0))
    assert [row.observed for row in checks.run_checks(df, suite).collect()] == [
        2,
        1,
        2,
        3,
        0,
    ]


def test_failed_quality_gate_rejects_entire_load(lake, orders):
    assert gates.append_if_passing(
        lake, STRICT_TABLE, orders("a"), bronze_order_checks()
    ) == (1, 0)
    with pytest.raises(QualityGateError, match=r"unique\(order_id\) = 1"):
        gates.append_if_passing(
            lake, STRICT_TABLE, orders("b", "b"), bronze_order_checks()
        )
    assert rows_of(lake.read(STRICT_TABLE), "order_id") == [("a",)]


def test_deliveries_are_validated_independently(spark, lake, caplog):
    valid = ("a", "", 1.0, DAYS[0])
    incomplete = ("a", "c", None, DAYS[0])
    df = create_df(
        spark,
        [valid, valid, incomplete, ("b", "c", 1.0, DAYS[1]), (None, "c", 1.0, DAYS[1])],
        STRICT_TABLE,
    )
    gates.append_passing_deliveries(
        lake, STRICT_TABLE, df, S.DELIVERED_ON, delivery_checks()
    )
    assert_rows_equal(lake.read(STRICT_TABLE), [valid, valid])
    assert_rows_equal(lake.read("orders_rejects"), [(*incomplete, "total_amount")])
    assert any(
        record.levelname == "ERROR" and "2024-01-02" in record.getMessage()
        for record in caplog.records
    )


def test_write_audit_publish_reaudits_after_concurrent_commit(
    lake, orders, monkeypatch
):
    def run_checks_with_concurrent_commit(df, suite):
        lake.append(NULLABLE_TABLE, orders("a"))
        return checks.run_checks(df, suite)

    monkeypatch.setattr(gates, "run_checks", run_checks_with_concurrent_commit)
    assert not gates.write_audit_publish(
        lake, NULLABLE_TABLE, orders("a"), bronze_order_checks(), "staging"
    ).published
    assert lake.read(NULLABLE_TABLE).count() == 1


def test_record_results_is_idempotent(spark, lake):
    def check_and_record(rows):
        results_df = checks.run_checks(
            create_df(spark, rows, STRICT_TABLE),
            [checks.no_nulls("order_id")],
            by=[S.DELIVERED_ON],
        )
        return trend.record_results(lake, "orders", results_df)

    rows = [(None, "c", 1.0, DAYS[day]) for day in (0, 5, 5, 6, 6)] + [
        ("a", "c", 1.0, DAYS[7])
    ]
    assert [
        check_and_record(rows),
        check_and_record(rows),
        check_and_record([(None, "c", 1.0, DAYS[6])] * 3),
    ] == [4, 0, 1]
    history = (
        trend.add_trend_columns(lake.read(trend.QUALITY_HISTORY))
        .orderBy(S.DELIVERED_ON)
        .collect()
    )
    assert [(row.previous_observed, row.degraded) for row in history] == [
        (None, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_large_rule_sets_run_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PASS", 3)
    rule_rows = [
        (n, "numbers", "id", "range", None, float(n), "too large") for n in range(8)
    ]
    results_df = rules.apply_rules(
        create_df(spark, rule_rows, CHECK_RULES), {"numbers": spark.range(7)}
    )
    assert_rows_equal(
        results_df.select("rule_id", "violations"),
        [(n, max(0, 6 - n)) for n in range(8)],
    )


def deliveries(spark, counts):
    start = date(2024, 2, 20)
    return create_df(
        spark,
        [
            (start + timedelta(day),)
            for day, count in enumerate(counts)
            for _ in range(count)
        ],
        "day date",
    )


def test_volume_baseline_matches_least_squares_fit_and_flags_holdout_anomalies(spark):
    rng = random.Random(1)
    counts = [
        40 + day // 4 + 15 * (day % 7 == 3) + rng.randrange(4) for day in range(100)
    ]
    counts[80], counts[90] = 0, 200
    baseline = (
        volume.compute_volume_baseline(deliveries(spark, counts), "day")
        .orderBy("day")
        .collect()
    )
    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(100)],
        dtype=float,
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix[:72], counts[:72])[0]
    assert [row.row_count for row in baseline] == counts and sum(
        row.is_training for row in baseline
    ) == 72
    assert [row.expected_rows for row in baseline] == pytest.approx(expected)
    assert [day for day, row in enumerate(baseline) if row.is_alert] == [80, 90]


@pytest.mark.parametrize("days, has_model", [(41, False), (42, True)])
def test_volume_baseline_requires_two_weeks_of_training_data(spark, days, has_model):
    baseline = volume.compute_volume_baseline(
        deliveries(spark, [2] * days), "day"
    ).collect()
    assert {(row.expected_rows, row.is_alert) for row in baseline} == {
        (2.0, False) if has_model else (None, None)
    }
