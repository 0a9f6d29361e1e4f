"""Test operators against brute-force reference implementations on multi-partition input."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_rows_equal,
    get_parquet_mtimes,
    create_df,
    get_executed_plan,
    rows_of,
    settings,
)
from tierlake.operators import (
    cells,
    dedup,
    diff,
    ordering,
    profile,
    running_sums,
    sampling,
    sketches,
    skew,
)
from tierlake.operators.components import link_clusters
from tierlake.operators.narrowing import KeyFilter
from tierlake.queries import ingestion, profiling

# AQE would otherwise coalesce small inputs into one partition, hiding cross-partition bugs.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.fixture
def spread(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield


def test_latest_per_key_breaks_ties_by_value_and_sorts_null_timestamps_last(spark):
    early = datetime(2024, 3, 10, 2, 30)
    late = datetime(2024, 3, 10, 3, 15)
    rows = [
        ("a", early, 1.0),
        ("a", late, NAN),
        ("a", late, 7.0),
        ("a", None, 0.0),
        ("b", None, 2.0),
        (None, early, 3.0),
    ]
    latest_df = dedup.get_latest_per_key(
        create_df(spark, rows, "k string, t timestamp_ntz, x double", 3), ["k"], ["t"]
    )
    assert_rows_equal(
        latest_df, [("a", late, 7.0), ("b", None, 2.0), (None, early, 3.0)]
    )
    assert "partial_min" in get_executed_plan(latest_df)


def test_find_first_occurrences_skips_null_and_existing_keys(spark):
    df = create_df(
        spark,
        [(5, "a"), (2, "a"), (3, "b"), (4, None), (6, "c")],
        "position int, k string",
        3,
    )
    existing_keys_df = create_df(spark, [("b",), ("b",), (None,)], "k string")
    assert rows_of(
        dedup.find_first_occurrences(df, [F.col("k")], "position", existing_keys_df)
    ) == [(2,), (6,)]


def test_salting_distributes_hot_key_and_preserves_group_aggregates(spark, spread):
    df = spark.range(3000).withColumn(
        "k", F.expr("CASE WHEN id >= 1000 THEN 0 WHEN id > 0 THEN id % 10 + 1 END")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = skew.with_group_aggregates(
            df,
            ["k"],
            skew.hash_salt(F.col("id")),
            first=(F.min, F.col("id")),
            size=(F.sum, F.lit(1)),
        )
        results = result_df.withColumn("task", F.spark_partition_id()).collect()
    groups = defaultdict(list)
    for row in results:
        groups[row.k].append(row.id)
    assert len(results) == 3000
    assert all(
        (r.first, r.size)
        == ((min(groups[r.k]), len(groups[r.k])) if r.id else (None, None))
        for r in results
    )
    assert max(Counter(row.task for row in results if row.k == 0).values()) < 500


def test_three_way_merge_handles_all_value_combinations(spark):
    values = ["absent", None, NAN, 1.0]
    cases = [(b, s, t) for b in values for s in values for t in values]
    version_dfs = {
        side: create_df(
            spark,
            [
                (n, case[index])
                for n, case in enumerate(cases)
                if case[index] != "absent"
            ],
            "k int, x double",
        )
        for index, side in enumerate(["base", "source", "target"])
    }
    incoming_df = cells.incoming_changes(
        diff.align_versions(["k"], ["x"], **version_dfs)
    )
    expected = [
        (n, t is not b)
        for n, (b, s, t) in enumerate(cases)
        if s is not b and s is not t
    ]
    assert_rows_equal(incoming_df.select("k", "is_conflict"), expected)


def test_keyless_diff_counts_duplicates(spark):
    old_df = create_df(
        spark,
        [("a", NAN), ("a", NAN), (None, None), ("b", 0.0), ("c", 1.0)],
        "s string, x double",
    )
    new_df = create_df(
        spark, [("a", NAN), (None, None), ("b", -0.0), ("C", 1.0)], "s string, x double"
    )
    assert_rows_equal(
        diff.keyless_diff(old_df, new_df),
        [("a", NAN, 2, 1), ("c", 1.0, 1, 0), ("C", 1.0, 0, 1)],
    )


@pytest.mark.parametrize("slots", [64, 1 << 27])
def test_key_filter_has_no_false_negatives(spark, slots):
    df = spark.range(4000).select((F.col("id") % 2000).alias("k"))
    keys_df = create_df(spark, [(3,), (3,), (1999,), (5000,), (None,)], "k int")
    match_counts = Counter(
        row.k for row in KeyFilter(keys_df, ["k"], slots).apply(df).collect()
    )
    assert match_counts[3] == match_counts[1999] == 2 and set(
        match_counts.values()
    ) == {2}
    assert len(match_counts) == 2 if slots > 64 else len(match_counts) < 300


def test_slices_pages_and_previews_use_code_point_order(spark, spread):
    keys = [f"k{n}" for n in range(200)] + ["", "Z", "\uffff", "\U0001f600"]
    df = create_df(spark, [(key,) for key in keys], "k string", 5)
    sorted_keys = sorted(keys)
    assert_rows_equal(
        ordering.with_slice(df, ["k"], 30),
        [(key, n // 30 * 30) for n, key in enumerate(sorted_keys)],
    )
    assert_rows_equal(
        ordering.page(df, ["k"], 200, 10),
        [(sorted_keys[n], n) for n in range(200, 204)],
    )
    assert_rows_equal(ordering.preview(df, ["k"], 2), [(1, "", 204), (2, "Z", 204)])


@pytest.mark.parametrize("size", [1, 2, 501])
def test_exact_quantiles_match_numpy_on_skewed_data(spark, spread, size):
    rng = random.Random(size)
    values = [
        rng.choice([5.0, rng.uniform(-10, 10), rng.uniform(0, 1e9)])
        for _ in range(size)
    ]
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 0.999, 1]
    df = create_df(spark, [(value,) for value in [*values, None]], "x double", 3)
    assert ordering.exact_quantiles(df, F.col("x"), probabilities) == pytest.approx(
        np.quantile(values, probabilities)
    )


def test_describe_excludes_nan_and_infinity_from_statistics(spark):
    df = create_df(
        spark,
        [(1.0, True), (3.0, None), (NAN, False), (float("inf"), True), (None, True)],
        "x double, b boolean",
    )
    stats = {row.column_name: row for row in profile.describe(df).collect()}
    assert tuple(stats["x"])[1:10] == pytest.approx(
        (4, 1, 2.0, 2**0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
    )
    assert (stats["b"].min_text, stats["b"].max_text, stats["b"].mean) == (
        "false",
        "true",
        None,
    )


def test_all_rows_satisfy_is_true_for_empty_input(spark):
    results = [
        spark.range(size).agg(profile.all_rows_satisfy(F.col("id") < 1)).first()[0]
        for size in (0, 1, 2)
    ]
    assert results == [True, True, False]


def brute_force_clusters(rows):
    cluster_by_id = {row[0]: {row[0]} for row in rows}
    for column in (1, 2):
        first_id_by_value = {}
        for row in rows:
            if row[column] is not None:
                merged = (
                    cluster_by_id[row[0]]
                    | cluster_by_id[first_id_by_value.setdefault(row[column], row[0])]
                )
                cluster_by_id.update(dict.fromkeys(merged, merged))
    return [
        (row_id, min(members), len(members))
        for row_id, members in cluster_by_id.items()
    ]


@pytest.mark.parametrize("edges_per_chunk", [1, 1_000_000])
def test_link_clusters_handles_long_chains_and_hot_keys(spark, spread, edges_per_chunk):
    rng = random.Random(3)
    links = [(n // 2, f"chain{(n + 1) // 2}") for n in range(150)] + [
        (1000 + n // 2, "common") for n in range(100)
    ]
    links += [
        (
            rng.choice([None, rng.randrange(2000, 2040)]),
            rng.choice([None, f"e{rng.randrange(40)}"]),
        )
        for _ in range(60)
    ]
    row_ids = rng.sample(range(-(2**62), 2**62, 2**50), len(links))
    rows = [(row_id, *link) for row_id, link in zip(row_ids, links)]
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": (
                "2" if edges_per_chunk == 1 else "10000"
            )
        },
    ):
        clusters_df = link_clusters(
            create_df(spark, rows, "id bigint, a int, b string", 4),
            "id",
            [F.col("a"), F.col("b")],
            edges_per_chunk,
        )
        assert_rows_equal(clusters_df, brute_force_clusters(rows))


@pytest.mark.parametrize("early_limit", ["1000", "5"])
def test_sample_per_group_has_exact_size_and_is_deterministic(spark, early_limit):
    df = spark.range(3000).withColumn(
        "g", F.expr("CASE WHEN id < 7 THEN 'small' WHEN id > 50 THEN 'large' END")
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": early_limit}
    ):
        samples = [
            sampling.sample_per_group(df.repartition(partitions), "g", "id", 20, 1)
            for partitions in (1, 5)
        ]
        assert rows_of(samples[0]) == rows_of(samples[1])
        assert ("Partial" in get_executed_plan(samples[1])) == (early_limit == "1000")
    assert Counter(group for _, group in rows_of(samples[0])) == {
        "small": 7,
        None: 20,
        "large": 20,
    }


def test_development_sample_includes_all_rows_for_sampled_customers(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    counts = [
        Counter(
            row[0]
            for row in spark.read.parquet(f"{data_dir}/{name}.parquet")
            .select("customer_id")
            .collect()
        )
        for name in ("raw_customers", "raw_orders")
    ]
    sample = rows_of(ingestion.development_sample(spark, data_dir))
    customer_count = len({*counts[0], *counts[1]} - {None})
    assert abs(len(sample) - 0.1 * customer_count) <= 2 * customer_count**0.5
    assert all(
        key is not None and row_counts == [counts[0][key], counts[1][key]]
        for key, *row_counts in sample
    )


@pytest.fixture(params=["shop", "awkward"])
def feed(request, spark, data_root, awkward_folder):
    """Return a landing directory and its orders grouped by delivery period."""
    data_dir = str(data_root / "sf0.01") if request.param == "shop" else awkward_folder
    orders_by_period = defaultdict(list)
    for row in spark.read.parquet(f"{data_dir}/raw_orders.parquet").collect():
        for period in (f"{row.delivered_on:%Y-%m}", sketches.OVERALL):
            orders_by_period[period].append(row)
    return data_dir, orders_by_period


def test_approx_distinct_counts_are_within_tolerance(spark, feed):
    data_dir, orders_by_period = feed
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert {row.delivery_period: row.row_count for row in estimates} == {
        period: len(rows) for period, rows in orders_by_period.items()
    }
    for row in estimates:
        for column in ("order_id", "customer_id"):
            exact_count = len(
                {order[column] for order in orders_by_period[row.delivery_period]}
                - {None}
            )
            assert abs(row[f"distinct_{column}s"] - exact_count) <= max(
                3, 0.05 * exact_count
            )


def test_approx_quantiles_are_within_rank_error_bound(spark, feed):
    data_dir, orders_by_period = feed
    estimates = profiling.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(orders_by_period)
    for row in estimates:
        values = np.array(
            [order.total_amount for order in orders_by_period[row.delivery_period]],
            dtype=float,
        )
        values = values[np.isfinite(values)]
        rank = row.pct / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.value_count == len(values) and row.amount in values
        assert (values <= row.amount).sum() >= rank - tolerance and (
            values < row.amount
        ).sum() <= rank + tolerance


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = F.expr(
        "CASE WHEN id < 1000 THEN 'one percent' WHEN id < 1499 THEN 'rare' "
        "WHEN id < 30000 THEN '' WHEN id < 100000 THEN string(id) END"
    )
    results = sketches.find_heavy_hitters(
        spark.range(0, 120_000, numPartitions=5).select(value_expr.alias("v")), "v"
    ).collect()
    exact_counts = {"one percent": 1000, "": 28501}
    assert {row.v for row in results} == set(exact_counts)
    assert all(
        row.total_rows == 100_000
        and abs(row.estimated_rows - exact_counts[row.v]) <= 500
        for row in results
    )


@pytest.mark.parametrize("offset", [0, 3, 1234, 2990, 5000])
def test_pagination_does_not_materialize_table(spark, offset):
    keys = sorted(
        ((n * 7919 % 50 or None, f"k{n}") for n in range(3000)),
        key=lambda key: (key[0] or 0, key[1]),
    )
    df = create_df(spark, keys[::-1], "a int, b string", 3)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_parquet_mtimes(checkpoint_dir)
    page_df = ordering.page(df, ["a", "b"], offset, 20, skipped_at_once=2)
    assert_rows_equal(
        page_df,
        [(*key, position) for position, key in enumerate(keys)][offset : offset + 20],
    )
    assert_rows_equal(
        ordering.get_page_after(df, ["a", "b"], keys[offset % 3000], 20),
        keys[offset % 3000 + 1 :][:20],
    )
    assert get_parquet_mtimes(checkpoint_dir) == mtimes_before


def test_running_sums_retract_amounts_without_precision_loss(spark):
    retained = [
        ("tiny", 1e-300),
        ("mixed", 0.1),
        ("mixed", 65536.0),
        ("huge", 1.7e308),
        ("endless", float("inf")),
    ]
    retracted = [
        ("mixed", 1e300),
        ("mixed", 0.7),
        ("tiny", float("inf")),
        ("gone", 5.0),
    ]
    empty_df, all_df, retracted_df = (
        create_df(spark, rows, "k string, amount double")
        for rows in ([], retained + retracted, retracted)
    )
    deltas = (
        running_sums.net_change(*dfs, ["k"], "amount")
        for dfs in ((empty_df, all_df), (retracted_df, empty_df))
    )
    totals_df = (
        running_sums.merge_sums(DataFrame.union(*deltas), ["k"])
        .groupBy("k")
        .agg(running_sums.total())
    )
    expected = {
        "tiny": 1e-300,
        "mixed": 65536.1,
        "huge": 1.7e308,
        "endless": float("inf"),
    }
    assert dict(totals_df.collect()) == pytest.approx(expected, rel=1e-14, abs=0)
