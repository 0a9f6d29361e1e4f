"""Test streaming jobs against batch results, with out-of-order micro-batches, restarts and replays."""

import random
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_data, models
from tests.support import (
    assert_rows_equal,
    get_parquet_mtimes,
    create_df,
    get_executed_plan,
    rows_of,
    unreadable,
)
from tierlake import schemas as S
from tierlake.plans import incremental, silver
from tierlake.queries import RUN_TIME
from tierlake.sources.csv_files import write_csv
from tierlake.sources.landing import (
    CUSTOMER_FEED,
    ORDER_FEED,
    STORED_USERS,
    USER_UPLOADS,
)
from tierlake.streaming import layers, monitoring, runner

ORDERS = awkward_data.orders(random.Random(8))
CUSTOMERS = awkward_data.customers(random.Random(8))


class LandingFolder:
    """A landing directory that receives one file per delivery."""

    def __init__(self, spark, path, table, file_format="parquet"):
        self.spark = spark
        self.folder = Path(path)
        self.table = table
        self.file_format = file_format
        self.folder.mkdir()

    def deliver(self, rows):
        output_path = str(self.folder / f"delivery-{len(list(self.folder.iterdir()))}")
        df = create_df(self.spark, rows, self.table)
        if self.file_format == "csv":
            write_csv(df, output_path)
        else:
            df.write.parquet(output_path)

    def stream(self):
        return runner.read_file_stream(
            self.spark,
            str(self.folder),
            self.table.schema,
            self.file_format,
            files_per_piece=1,
        )


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that crashes a job after it commits a micro-batch but before Spark checkpoints it."""

    def run_until_crash(job):
        process_batch = runner.StreamJob._take_piece

        def process_batch_and_crash(self, batch_df, batch_id):
            process_batch(self, batch_df, batch_id)
            raise ConnectionError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(runner.StreamJob, "_take_piece", process_batch_and_crash)
            job.catch_up()

    return run_until_crash


def test_bronze_ingests_exactly_once_after_crash(
    spark, lake, tmp_path, crash_after_commit
):
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED, "csv")
    for batch in (ORDERS[:100], ORDERS[100:200], ORDERS[200:]):
        source.deliver(batch)

    def create_job():
        return layers.bronze_job(lake, S.DATED_ORDERS_BRONZE, source.stream())

    crash_after_commit(create_job())
    assert 0 < lake.read(S.ORDERS_BRONZE, S.BRONZE).count() <= 100
    create_job().catch_up()
    head = lake.catalog.resolve(S.BRONZE)
    create_job().catch_up()
    assert lake.catalog.resolve(S.BRONZE) == head
    assert_rows_equal(
        lake.read(S.ORDERS_BRONZE, S.BRONZE), [row for row in ORDERS if None not in row]
    )
    assert_rows_equal(
        lake.read("orders_bronze_rejects", S.BRONZE).drop("missing_fields"),
        [row for row in ORDERS if None in row],
    )


def test_silver_and_gold_match_batch_results_after_each_micro_batch(
    spark, lake, tmp_path, crash_after_commit
):
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED)
    delivered = []
    for batch_id, batch in enumerate((ORDERS[170:], ORDERS[:60], ORDERS[60:170])):
        source.deliver(batch)
        delivered += batch
        if batch_id == 1:
            crash_after_commit(layers.order_analytics_job(lake, source.stream()))
        layers.order_analytics_job(lake, source.stream()).catch_up()
        silver_df = lake.read(
            S.ORDERS_SILVER, S.SILVER, columns=["order_id", *S.ORDER_VALUE_FIELDS]
        )
        assert_rows_equal(silver_df, models.silver_orders(delivered))
        assert_rows_equal(
            lake.read(S.ORDER_ANALYTICS, S.GOLD).drop("created_at"),
            models.order_analytics(delivered),
        )


def order(order_id, amount, version, month):
    return (
        order_id,
        "C1",
        datetime(2024, month, 1),
        amount,
        "pending",
        datetime(2024, 12, version),
        date(2024, 12, 31),
    )


def test_micro_batch_reads_only_silver_files_with_matching_orders(
    spark, lake, tmp_path
):
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED)
    silver_dir = tmp_path / "warehouse/ecommerce/orders_silver"
    delivered = [
        order("first", 1e300, 1, 1),
        order("second", 0.5, 1, 1),
        order("other", 2.0, 1, 2),
    ]
    source.deliver(delivered)
    layers.order_analytics_job(lake, source.stream()).catch_up()
    with unreadable(get_parquet_mtimes(silver_dir)):
        for n in range(3):
            source.deliver(batch := [order(f"new {n}", 1.0, 1, 2)])
            delivered += batch
        layers.order_analytics_job(lake, source.stream()).catch_up()
    with unreadable(
        [file for file in get_parquet_mtimes(silver_dir) if "month=2" in file]
    ):
        source.deliver(batch := [order("first", 0.25, 2, 3)])
        layers.order_analytics_job(lake, source.stream()).catch_up()
        january_df = lake.read(S.ORDERS_SILVER, S.SILVER, "month = 1")
        assert rows_of(january_df, "order_id") == [
            ("second",)
        ] and "Join" not in get_executed_plan(january_df)
    assert_rows_equal(
        lake.read(S.ORDER_ANALYTICS, S.GOLD).drop("created_at"),
        models.order_analytics(delivered + batch),
    )


def test_stream_ignores_stale_updates_to_written_off_orders_without_state_store(
    spark, lake, tmp_path
):
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED)
    source.deliver([order("gone", 0.0, 2, 1), order("moved", 1.0, 2, 1)])
    source.deliver(
        [order("gone", 5.0, 1, 1), order("moved", 2.0, 3, 2), order("new", 3.0, 1, 1)]
    )
    query = layers.silver_orders_job(lake, source.stream()).start()
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        lake.read(S.ORDERS_SILVER, S.SILVER).select("order_id", "month"),
        [("moved", 2), ("new", 1)],
    )


def test_stream_does_not_duplicate_orders_written_by_another_job(spark, lake, tmp_path):
    silver.store(
        lake,
        silver.ORDERS_BY_MONTH,
        create_df(spark, [order("a", 1.0, 1, 1)], ORDER_FEED),
        RUN_TIME,
    )
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED)
    source.deliver([order("a", 2.0, 2, 5)])
    layers.silver_orders_job(lake, source.stream()).catch_up()
    assert rows_of(lake.read(S.ORDERS_SILVER, S.SILVER), "order_id", "month") == [
        ("a", 5)
    ]


def test_gold_recovers_after_crash_between_silver_and_gold_commits(
    spark, lake, tmp_path, monkeypatch
):
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED)
    source.deliver(ORDERS)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(incremental, "refresh_order_analytics", lambda *args: 1 / 0)
        layers.order_analytics_job(lake, source.stream()).catch_up()
    silver_head = lake.catalog.resolve(S.SILVER)
    layers.order_analytics_job(lake, source.stream()).catch_up()
    assert lake.catalog.resolve(S.SILVER) == silver_head
    assert_rows_equal(
        lake.read(S.ORDER_ANALYTICS, S.GOLD).drop("created_at"),
        models.order_analytics(ORDERS),
    )


def test_customer_analytics_job_writes_new_orders_to_silver_once(spark, lake, tmp_path):
    sources = LandingFolder(spark, tmp_path / "orders", ORDER_FEED), LandingFolder(
        spark, tmp_path / "customers", CUSTOMER_FEED
    )
    sources[0].deliver([order("first", 1.0, 1, 1)])
    sources[0].deliver([order("second", 2.0, 1, 1)])
    sources[1].deliver(
        [("C1", "Made Up", "a@b.test", RUN_TIME, True, date(2024, 1, 1))]
    )
    layers.customer_analytics_job(
        lake, *(source.stream() for source in sources)
    ).catch_up()
    assert rows_of(
        lake.read(S.CUSTOMER_ANALYTICS, S.GOLD), "total_orders", "total_spent"
    ) == [(2, 3.0)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in get_parquet_mtimes(tmp_path)
            if "/orders_silver/" in file
        )
        == 2
    )


def test_customer_analytics_includes_orders_of_late_arriving_customers(
    spark, lake, tmp_path
):
    sources = LandingFolder(spark, tmp_path / "orders", ORDER_FEED), LandingFolder(
        spark, tmp_path / "customers", CUSTOMER_FEED
    )
    delivered = [], []
    for batches in (
        (ORDERS[:130], []),
        ([], CUSTOMERS[:20]),
        (ORDERS[130:], CUSTOMERS[20:]),
    ):
        for source, source_rows, batch in zip(sources, delivered, batches):
            if batch:
                source.deliver(batch)
                source_rows += batch
        layers.customer_analytics_job(
            lake, *(source.stream() for source in sources)
        ).catch_up()
        assert_rows_equal(
            lake.read(S.CUSTOMER_ANALYTICS, S.GOLD).drop("created_at"),
            models.customer_analytics(*delivered),
        )
    assert models.customer_analytics(*delivered)


def test_delivery_counts_are_exact_across_micro_batches(
    spark, lake, tmp_path, crash_after_commit
):
    source = LandingFolder(spark, tmp_path / "orders", ORDER_FEED)
    source.deliver(ORDERS[:90])
    monitoring.delivery_quality_job(lake, source.stream()).catch_up()
    source.deliver(ORDERS[90:200])
    source.deliver(ORDERS[200:])
    crash_after_commit(monitoring.delivery_quality_job(lake, source.stream()))
    monitoring.delivery_quality_job(lake, source.stream()).catch_up()

    orders_by_day = defaultdict(list)
    for row in ORDERS:
        orders_by_day[row[-1]].append(row)
    expected = []
    for day, rows in orders_by_day.items():
        violation_counts = [
            sum(row[column] is None for row in rows) for column in (0, 1, 3)
        ]
        violation_counts.append(len(rows) - len({row[0] for row in rows}))
        expected.append((day, len(rows), *violation_counts, not any(violation_counts)))
    assert_rows_equal(lake.read(monitoring.DELIVERY_QUALITY), expected)
