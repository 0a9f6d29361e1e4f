"""Tests for sketch-based drift detection against the exact Kolmogorov-Smirnov distance."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import NAN, get_parquet_mtimes, create_df, rows_of, unreadable
from tierlake.quality.drift import SKETCHES, DriftRule, drift_history, record_drift

FEED_SCHEMA = "delivered_on date, amount double"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def exact_ks_distance(left, right):
    pooled = np.concatenate([left, right])
    ecdfs = (
        np.searchsorted(np.sort(sample), pooled, side="right") / len(sample)
        for sample in (left, right)
    )
    return np.abs(np.subtract(*ecdfs)).max()


def deliveries(spark, amounts):
    return create_df(
        spark,
        [
            (day(offset), value)
            for offset, values in amounts.items()
            for value in values
        ],
        FEED_SCHEMA,
        3,
    )


def test_detects_injected_drift_without_rescanning_earlier_deliveries(
    spark, lake, tmp_path
):
    rng = np.random.default_rng(1)
    # A third of the amounts share one value. The scale changes on day 20, and days 8 and 9 have no delivery.
    amounts = {
        n: np.append(rng.lognormal(4, 1, 4000).round(1), [49.9] * 2000)
        for n in range(36)
        if n not in (8, 9)
    }
    amounts = {
        offset: values * (1.5 if offset >= 20 else 1)
        for offset, values in amounts.items()
    }
    rule = DriftRule(baseline_days=7)
    drift_starts = []
    processed_files = {}
    for offsets in (range(20), range(20, 22), range(22, 36)):
        batch_df = deliveries(
            spark, {offset: amounts[offset] for offset in offsets if offset in amounts}
        )
        batch_df.write.mode("append").partitionBy("delivered_on").parquet(
            str(tmp_path / "feed")
        )
        with unreadable(processed_files):
            feed_df = spark.read.schema(FEED_SCHEMA).parquet(str(tmp_path / "feed"))
            drift_starts.append(record_drift(lake, "feed", feed_df, "amount", rule))
        processed_files = get_parquet_mtimes(tmp_path / "feed")
    assert drift_starts == [[], [day(20)], []]

    drift_by_day = {
        (row.delivered_on - day(0)).days: row
        for row in drift_history(lake, "feed", "amount").collect()
    }
    assert drift_by_day.keys() == amounts.keys() and drift_by_day.pop(0)[1:] == (
        6000,
        0,
        None,
        False,
        False,
    )
    for offset, row in drift_by_day.items():
        baseline = np.concatenate(
            [
                values
                for prior_offset, values in amounts.items()
                if offset - 7 <= prior_offset < offset
            ]
        )
        assert row.baseline_count == len(baseline)
        assert row.distance == pytest.approx(
            exact_ks_distance(amounts[offset], baseline), abs=0.01
        )
        assert row.drifted == (
            row.distance > 0.02 + 1.95 * (1 / 6000 + 1 / len(baseline)) ** 0.5
        )
    assert (
        set(range(20, 25))
        <= {offset for offset, row in drift_by_day.items() if row.drifted}
        <= set(range(20, 27))
    )
    assert max(len(row.sketch) for row in lake.read(SKETCHES).collect()) < 20_000


def test_handles_edge_case_values_late_deliveries_and_reruns(spark, lake):
    def run_drift_check(amounts, table="feed"):
        return record_drift(lake, table, deliveries(spark, amounts), "amount")

    assert run_drift_check({}) == [] and drift_history(lake, "feed", "amount").isEmpty()
    amounts = {
        0: [0.0] * 50 + [None, NAN],
        2: [-0.0] * 50,
        3: [NAN, float("inf")],
        4: [-1e308] * 50,
        40: [1.0],
    }
    assert run_drift_check(amounts) == [day(4)]
    expected = [
        (day(0), 50, 0, None, False, False),
        (day(2), 50, 50, 0.0, False, False),
    ]
    expected += [
        (day(4), 50, 100, 1.0, True, True),
        (day(40), 1, 0, None, False, False),
    ]
    refs_before = lake.catalog.refs()
    assert run_drift_check(amounts) == [] and lake.catalog.refs() == refs_before
    assert (
        run_drift_check({**amounts, 1: [7.0] * 50}) == [day(1)]
        and run_drift_check({2: [5.0]}, "other") == []
    )
    assert set(rows_of(drift_history(lake, "feed", "amount"))) == {
        *expected,
        (day(1), 50, 50, 1.0, True, True),
    }
