import json
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import rows_of, write_source
from tierlake import Lakehouse
from tierlake import schemas as S
from tierlake.cli import main
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command against the test warehouse and returns its exit code."""
    return lambda *args: main(
        ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
    )


def test_end_to_end_from_sample_data_to_tagged_release(run, lake, tmp_path, capsys):
    assert run("smoke-test") == run("stats") == 1
    assert run("sample-data", tmp_path / "raw", "--orders", 300, "--customers", 20) == 0
    assert (
        run(
            "run",
            tmp_path / "raw/orders",
            tmp_path / "raw/customers",
            "--check",
            "--strict",
        )
        == 0
    )
    for command in (
        ["smoke-test"],
        ["stats"],
        ["check"],
        ["merge", "gold"],
        ["tag", "v1"],
        ["refs"],
        ["log"],
    ):
        assert run(*command) == 0
    assert (
        lake.read(S.CUSTOMER_ANALYTICS, "v1").groupBy().sum("total_orders").first()[0]
        == 300
    )
    capsys.readouterr()
    assert run("preview", "orders_silver", "--ref", "silver", "--limit", 2) == 0
    output = capsys.readouterr().out
    assert "ORD000002" in output and "ORD000003" not in output and "300" in output


def test_each_layer_runs_separately(run, spark, lake, tmp_path):
    header = ",".join(S.ORDER_FIELDS)
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        f"{header}\nO1,C1,2024-06-01T00:00:00,5,Pending,2024-06-01T00:00:00\n"
    )
    assert run("silver", "orders") == run("gold", "order_analytics") == 1
    assert (
        run("bronze", "orders", input_dir)
        == run("silver", "orders")
        == run("gold", "order_analytics")
        == 0
    )
    (input_dir / "bad.csv").write_text(
        f"{header}\nO2,C1,2024-06-01T00:00:00,7,pending,2024-06-01T00:00:00\nmade-up damage\n"
    )
    assert run("bronze", "orders", input_dir / "bad.csv") == 1
    assert run("bronze", "orders", input_dir / "bad.csv", "--quarantine") == 0
    assert (
        run("silver", "orders", "--incremental")
        == run("gold", "order_analytics", "--incremental")
        == 0
    )
    assert (
        run("backfill", 2024, 6)
        == run("compact", "orders_bronze", "--branch", "bronze")
        == 0
    )
    assert (
        run(
            "scan",
            "order_analytics",
            "--ref",
            "gold",
            "--columns",
            "total_revenue",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [(12.0,)]


def test_run_daily_trace_and_withdraw_share_one_warehouse(run, lake, tmp_path):
    assert run("sample-data", tmp_path / "raw", "--orders", 50, "--customers", 5) == 0
    assert run("run", tmp_path / "raw/orders", tmp_path / "raw/customers") == 0
    timestamp = datetime(2024, 6, 1)
    days = (date(2024, 6, 2), date(2024, 6, 3))
    orders = [
        ("NEW", "C", timestamp, 5.0, "pending", timestamp, days[0]),
        (None, "C", timestamp, 5.0, "", timestamp, days[1]),
    ]
    write_source(tmp_path / "landing", ORDER_FEED, orders)
    write_source(
        tmp_path / "landing",
        CUSTOMER_FEED,
        [("C", "Made Up", "c@x.test", timestamp, True, days[0])],
    )
    assert [run("daily", tmp_path / "landing", "--audit") for _ in range(2)] == [1, 0]
    assert (
        run("backfill", 2024, 6)
        == run("smoke-test")
        == run("trend")
        == run("runs", "--stages")
        == 0
    )
    assert lake.read(S.ORDERS_SILVER, S.SILVER).count() == 51
    assert (
        lake.read(S.ORDER_ANALYTICS, S.GOLD).groupBy().sum("total_orders").first()[0]
        == 51
    )
    assert run("blame", "orders_silver") == 0

    (tmp_path / "traced.csv").write_text(
        f"{','.join(S.ORDER_FIELDS)}\nT,C,2024-06-01T00:00:00,7,ok,2024-06-01T00:00:00\n"
    )
    assert (
        run("trace", tmp_path / "traced.csv")
        == run("withdraw", days[0])
        == run("daily", tmp_path / "landing")
        == 0
    )
    assert rows_of(lake.read(S.ORDER_LINEAGE, S.GOLD), "total_revenue") == [(7.0,)]
    assert rows_of(
        lake.read(S.CUSTOMER_ANALYTICS, S.GOLD, "customer_id = 'C'"), "total_spent"
    ) == [(7.0,)]
    assert [run("readmit", day) for day in days] == [0, 1]
    assert run("daily", tmp_path / "landing") == run("smoke-test") == run("runs") == 0
    assert rows_of(
        lake.read(S.CUSTOMER_ANALYTICS, S.GOLD, "customer_id = 'C'"), "total_spent"
    ) == [(12.0,)]


def test_large_file_ingestion_clustering_and_replica_repair(run, spark, lake, tmp_path):
    records = (
        f'O{n},C{n % 3},2024-0{n % 2 + 1}-01T00:00:00,5,"two\nlines",2024-06-01T00:00:00\n'
        for n in range(40)
    )
    (tmp_path / "orders.csv").write_text(
        f"{','.join(S.ORDER_FIELDS)}\n{''.join(records)}"
    )
    (tmp_path / "customers.csv").write_text(
        f"{','.join(S.CUSTOMER_FIELDS)}\nC1,Made Up,c@x.test,2024-01-01T00:00:00,true\n"
    )
    for command in (
        ["bronze-large", "orders", tmp_path / "orders.csv", "--piece-bytes", 700],
        ["bronze", "customers", tmp_path / "customers.csv"],
        ["silver", "orders"],
        ["silver", "customers"],
        ["cluster", "orders_silver", "order_date", "order_id", "--branch", "silver"],
        [
            "scan",
            "orders_silver",
            "--ref",
            "silver",
            "--period",
            "order_date=2024-01-01/2024-02-01",
        ],
        ["lookup-costs", "orders_silver", "order_id = 'O7'", "--ref", "silver"],
        ["gold", "customer_analytics", "--buckets", 2],
        ["gold", "customer_retention"],
    ):
        assert run(*command) == 0
    assert rows_of(lake.read(S.CUSTOMER_ANALYTICS, S.GOLD), "total_orders") == [(13,)]
    assert rows_of(
        lake.read(S.CUSTOMER_RETENTION, S.GOLD), "month", "retained_customers"
    ) == [(1, 0), (2, 3)]

    backup = Lakehouse(spark, str(tmp_path / "backup"))
    backup.create_branch(S.SILVER)
    backup.append(
        S.ORDERS_SILVER,
        lake.read(S.ORDERS_SILVER, S.SILVER, "order_id <> 'O7'"),
        S.SILVER,
    )
    verify_args = [
        "--warehouse",
        tmp_path / "backup",
        "verify-replica",
        "orders_silver",
        tmp_path / "warehouse",
    ]
    assert [
        run(*verify_args, "--branch", "silver", *flags)
        for flags in ([], ["--repair"], [])
    ] == [1, 0, 0]


def test_drift_command_fails_only_on_first_detection(run, tmp_path):
    rows = [
        (None, None, None, 10.0**day, None, None, date(2024, 1, day))
        for day in (1, 2)
        for _ in range(30)
    ]
    write_source(tmp_path, ORDER_FEED, rows)
    assert [run("drift", tmp_path) for _ in range(2)] == [1, 0]


def test_errors_return_nonzero_exit_code(run, tmp_path):
    assert (
        run("preview", "orders_silver", "--ref", "nowhere")
        == run("preview", "nothing")
        == 1
    )
    assert run("run", tmp_path / "absent", tmp_path / "absent") == 1
    assert run("ingest", tmp_path / "absent.json") == 1
    assert main(["stats"]) == 1


def test_ingest_command_fails_on_validation_failure(run, lake, tmp_path):
    (tmp_path / "ages.csv").write_text("age\n5\n500\n")
    for limit, exit_code in ((100, 1), (1000, 0)):
        spec = {
            "source": {"type": "csv", "location": "ages.csv"},
            "destination": {"table": "ages"},
            "schema": {"age": "integer"},
            "validations": [f"age < {limit}"],
        }
        (tmp_path / f"{limit}.json").write_text(json.dumps(spec))
        assert (
            run("ingest", tmp_path / f"{limit}.json", "--trial")
            == run("ingest", tmp_path / f"{limit}.json")
            == exit_code
        )
    assert rows_of(lake.read("ages")) == [(5,), (500,)]
    assert [run("holds", "ages", f"age > {lower_bound}") for lower_bound in (4, 5)] == [
        0,
        1,
    ]
    assert [run("fits", "ages", "age", dtype) for dtype in ("smallint", "tinyint")] == [
        0,
        1,
    ]


def test_history_commands(run, awkward_folder):
    assert (
        run("history-adopt", awkward_folder)
        == run("history-read", "orders", "--ref", "v2")
        == 0
    )
    assert run("history-rollback", "typo") == run("history-merge", "dev") == 1
    assert (
        run("history-merge", "dev", "--prefer", "source")
        == run("history-diff", "orders", "v2", "main")
        == 0
    )
    assert (
        run("history-review")
        == run("history-expire", "2024-12-01")
        == run("history-read", "orders")
        == 0
    )


def test_package_runs_as_module():
    def run_module(*args):
        command = [sys.executable, "-m", "tierlake", *args]
        return subprocess.run(
            command,
            cwd=Path(__file__).parent.parent,
            capture_output=True,
            text=True,
            check=False,
        )

    assert "gold_order_analytics: " in run_module("queries").stdout
    assert run_module("stats").returncode == 1


def test_growing_file_is_ingested_incrementally_through_to_gold(run, lake, tmp_path):
    first, second = (
        f'O{n},C1,2024-06-01T00:00:00,{n},5" box,2024-06-01T00:00:00' for n in (1, 2)
    )
    content = f"{','.join(S.ORDER_FIELDS)}\n{first}\n{second}"
    path = tmp_path / "orders.csv"
    path.write_text(content[:-9])
    assert run("bronze-large", "orders", path, "--growing") == 0
    assert rows_of(lake.read("orders_bronze", S.BRONZE), "order_id") == [("O1",)]
    path.write_text(content)
    assert run("follow", path, "--finished") == 0
    assert rows_of(
        lake.read(S.ORDER_LINEAGE, S.GOLD), "file_name", "status", "total_revenue"
    ) == [("orders.csv", '5" box', 3.0)]
    assert run("cohorts", "--months", 3) == 0 and lake.has_table(
        S.CUSTOMER_RETENTION, S.GOLD
    )
