"""Test file and database sources. The malformed lines and edge-case strings are synthetic."""

import gzip
import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_rows_equal, create_df, rows_of, settings
from tierlake import schemas as S
from tierlake.plans import bronze, exports
from tierlake.queries import RUN_TIME, ingestion
from tierlake.sources import samples
from tierlake.sources.csv_files import CsvDialect, read_csv, write_csv

HEADER = ",".join(S.ORDER_FIELDS)
RECORD = "O1,C1,2024-01-01T00:00:00,9.5,ok,2024-01-02T00:00:00"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    strings = [
        None,
        "",
        " ",
        " a ",
        "a\r\nb",
        "a\r",
        "\n",
        '"',
        '""',
        '\\"',
        "\\",
        ",",
        "#x",
        "\ufeffx",
        "\0",
        "null",
        "x" * 70_000,
    ]
    numbers = [None, NAN, float("inf"), 5e-324, 0.1 + 0.2, -1.7976931348623157e308]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    rows = [
        (
            first,
            numbers[n % 6],
            timestamps[n % 4],
            timestamps[n % 3] and timestamps[n % 3].date(),
            last,
        )
        for n, (first, last) in enumerate(
            (first, last) for first in strings for last in strings
        )
    ]
    source_df = create_df(
        spark, rows * 2, "a string, x double, t timestamp_ntz, d date, z string", 3
    )
    write_csv(source_df, str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), source_df.schema)
    assert Counter(map(repr, map(tuple, reloaded_df.collect()))) == Counter(
        map(repr, rows * 2)
    )


@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\n{RECORD.replace('9.5', 'oops')}\n",
        f"{HEADER.replace('status', 'state')}\n{RECORD}\n",
    ],
)
def test_invalid_value_or_header_fails_typed_load_without_committing(
    spark, lake, tmp_path, content
):
    (tmp_path / "orders.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        bronze.ingest_rows(
            lake,
            S.ORDERS_BRONZE,
            read_csv(spark, str(tmp_path / "orders.csv"), S.ORDERS_BRONZE.schema),
        )
    assert lake.tables(S.BRONZE) == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multi_line", [True, False])
def test_large_csv_is_splittable_unless_multiline(
    spark, tmp_path, line_end, multi_line
):
    lines = ["n,text", *(f'{n},"a,""{n}"" "' for n in range(500)), "500,", '501,""']
    (tmp_path / "large.csv").write_bytes(line_end.join(lines).encode())
    schema = create_df(spark, [], "n int, text string").schema
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = read_csv(
            spark, str(tmp_path / "large.csv"), schema, CsvDialect(line_end, multi_line)
        )
        assert_rows_equal(
            df, [*((n, f'a,"{n}" ') for n in range(500)), (500, None), (501, "")]
        )
        assert (df.select(F.spark_partition_id()).distinct().count() == 1) == multi_line


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text('n,x,flag,text\n1,1.5,true,"a\nb"\n2,,false,c\n')
    inferred_df = read_csv(spark, str(tmp_path / "any.csv"))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "double",
        "boolean",
        "string",
    ]
    assert_rows_equal(inferred_df, [(1, 1.5, True, "a\nb"), (2, None, False, "c")])


def test_rejected_files_are_reported_without_blocking_valid_files(spark, lake):
    lines = [
        ("good", 1, HEADER),
        ("good", 2, RECORD),
        ("good", 3, RECORD),
        ("headless", 2, RECORD),
    ]
    lines += [
        ("bad", 1, HEADER),
        ("bad", 2, RECORD),
        ("bad", 500_000, "x"),
        ("bad", 900_000, 'x"'),
    ]
    lines_df = create_df(
        spark, lines, "file_name string, line_no bigint, line string", 3
    )
    for _ in range(2):
        assert bronze.ingest_csv_files(lake, S.ORDERS_BRONZE, lines_df) == (2, 2)
    assert lake.read(S.ORDERS_BRONZE, S.BRONZE).count() == 4
    rejected_df = lake.read(
        bronze.rejected_files_table(S.ORDERS_BRONZE), S.BRONZE
    ).distinct()
    assert_rows_equal(
        rejected_df, [("bad", 2, 500_000, "field_count"), ("headless", 0, 1, "header")]
    )


def test_every_input_line_is_loaded_or_rejected(spark, lake, awkward_folder):
    for name, ingest, table, skip_predicate in (
        ("order_csv_lines", bronze.ingest_csv_lines, S.ORDERS_BRONZE, "line_no = 1"),
        (
            "customer_json_lines",
            bronze.ingest_json_lines,
            S.CUSTOMER_RESPONSES_BRONZE,
            "false",
        ),
    ):
        lines_df = spark.read.parquet(f"{awkward_folder}/{name}.parquet")
        counts = ingest(lake, table, lines_df)
        assert counts == tuple(
            lake.read(target, S.BRONZE).count()
            for target in (table, bronze.rejected_lines_table(table))
        )
        assert (
            min(counts) > 0
            and sum(counts) == lines_df.where(f"NOT ({skip_predicate})").count()
        )


def test_sample_orders_have_expected_format_and_distribution(spark, tmp_path):
    num_rows = 20_000
    orders = exports.export_sample_orders(
        spark, str(tmp_path / "orders"), RUN_TIME, num_rows
    ).toPandas()
    assert sorted(orders.order_id) == [f"ORD{n:06d}" for n in range(1, num_rows + 1)]
    assert set(orders.customer_id) == {f"CUST{n:04d}" for n in range(1, 201)}
    assert (orders.order_date.min(), orders.order_date.max()) == (
        datetime(2024, 1, 1),
        datetime(2024, 12, 31),
    )
    assert orders.order_date.nunique() == 366 and set(orders.created_at) == {RUN_TIME}
    assert orders.total_amount.between(10, 1000).all() and all(
        x == round(x, 2) for x in orders.total_amount
    )
    assert abs(orders.total_amount.mean() - 505) < 1700 / num_rows**0.5
    proportions = orders.status.value_counts(normalize=True)
    assert (
        set(proportions.index) == set(samples.STATUSES)
        and (abs(proportions - 0.25) < 3 / num_rows**0.5).all()
    )
    assert (
        abs(orders.total_amount.corr(orders.order_date.dt.dayofyear))
        < 4 / num_rows**0.5
    )


def test_sample_customers_match_source_row_count(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    customers = ingestion.sample_customers_export(spark, data_dir).collect()
    num_rows = spark.read.parquet(f"{data_dir}/raw_customers.parquet").count()
    expected = [
        (f"CUST{n:04d}", f"Customer {n}", f"customer{n}@example.com")
        for n in range(1, num_rows + 1)
    ]
    assert_rows_equal([row[:3] for row in customers], expected)
    days = [(row.signup_date.date() - date(2023, 1, 1)).days for row in customers]
    assert (
        0 <= min(days)
        and max(days) <= 500
        and abs(sum(days) / num_rows - 250) < 900 / num_rows**0.5
    )
    assert (
        abs(sum(row.is_active for row in customers) / num_rows - 0.5)
        < 3 / num_rows**0.5
    )


def test_same_seed_generates_same_rows_regardless_of_partitioning(spark):
    single_partition_rows = rows_of(samples.generate_orders(spark, RUN_TIME, 1500))
    assert (
        rows_of(samples.generate_orders(spark, RUN_TIME, 4000))[:1500]
        == single_partition_rows
    )
    assert (
        rows_of(samples.generate_orders(spark, RUN_TIME, 1500, seed=7))
        != single_partition_rows
    )
