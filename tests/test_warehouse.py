import pytest

from tests.support import (
    NAN,
    assert_rows_equal,
    get_parquet_mtimes,
    create_df,
    get_executed_plan,
    rows_of,
)
from tierlake import Table
from tierlake import schemas as S
from tierlake.errors import (
    MergeConflictError,
    QualityGateError,
    SchemaMismatchError,
)
from tierlake.warehouse import compaction, parts
from tierlake.warehouse.changes import blame
from tierlake.warehouse.loading import load
from tierlake.warehouse.merging import diff, merge

COLUMNS = {"id": S.STRING, "month": S.INT, "amount": S.DOUBLE}
LOG = Table.declare("log", COLUMNS, optional=["amount"])
ITEMS = Table.declare("items", COLUMNS, key=["id"], optional=["amount"])
MONTHLY = ITEMS.partitioned_by("month")

A = ("a", 1, 1.0)
B = ("b", 1, NAN)
C = ("c", 2, None)
D = ("d", 3, 4.0)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, records, LOG)


def make_partitioned_df(spark, num_rows, files):
    return spark.range(0, num_rows, numPartitions=files).selectExpr(
        "md5(string(id)) AS id", "1 AS month", "1D AS amount"
    )


def test_branches_are_isolated_and_share_data_files(lake, rows, tmp_path):
    lake.append(LOG, rows(A, B))
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert lake.create_branch("dev") and get_parquet_mtimes(tmp_path) == mtimes_before
    lake.append("log", rows(C), "dev")
    lake.append(LOG, rows(A))
    assert not lake.create_branch("dev")
    assert_rows_equal(lake.read("log", "dev"), [A, B, C])
    assert_rows_equal(lake.read("log"), [A, A, B])


def test_read_pushes_down_filters_and_prunes_columns(lake, rows):
    lake.append(MONTHLY, rows(A, B, C, D))
    lake.append(MONTHLY, rows(("e", 1, 5.0)))
    filtered_df = lake.read("items", where="month = 1 AND id > 'a'", columns=["id"])
    assert rows_of(filtered_df) == [("b",), ("e",)]
    plan = get_executed_plan(filtered_df)
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThan(id,a)" in plan
    assert "ReadSchema: struct<id:string>" in plan


def test_compaction_skips_large_files(spark, lake):
    lake.append(LOG, make_partitioned_df(spark, 12_000, files=2))
    (large_part,) = lake.version(LOG).parts
    lake.append(LOG, make_partitioned_df(spark, 50, files=5))
    assert compaction.compact(
        lake, LOG, target_bytes=lake.root.usage([large_part]).bytes * 2 // 3
    )
    assert large_part in lake.version(LOG).parts
    assert (
        compaction.list_data_files(lake, LOG).count() == 3
        and lake.read(LOG).count() == 12_050
    )


def test_compaction_writes_multiple_files_of_target_size(spark, lake):
    lake.append(LOG, make_partitioned_df(spark, 12_000, files=12))
    total_bytes = lake.root.usage(lake.version(LOG).parts).bytes
    compaction.compact(lake, LOG, target_bytes=total_bytes // 3 + 1)
    assert (
        compaction.list_data_files(lake, LOG).count() == 3
        and lake.read(LOG).distinct().count() == 12_000
    )


def test_schema_evolution_is_metadata_only_and_isolated_to_branch(
    spark, lake, rows, tmp_path
):
    lake.append(MONTHLY, rows(A, D))
    lake.create_branch("dev")
    mtimes_before = get_parquet_mtimes(tmp_path)
    with lake.transaction("dev", "Evolve") as transaction:
        transaction.alter(
            "items",
            lambda t: t.rename_column("month", "period").rename_column("id", "month"),
        )
        transaction.alter(
            "items", lambda t: t.drop_column("amount").add_column("amount", S.STRING)
        )
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    lake.append(
        "items",
        create_df(spark, [("new", 7, "x")], "amount string, period int, month string"),
        "dev",
    )
    assert lake.read("items", "dev").columns == ["month", "period", "amount"]
    assert_rows_equal(
        lake.read("items", "dev"), [("a", 1, None), ("d", 3, None), ("x", 7, "new")]
    )
    assert_rows_equal(lake.read("items"), [A, D])
    with pytest.raises(SchemaMismatchError):
        MONTHLY.drop_column("month")


def test_overwritten_keyless_table_causes_merge_conflict(lake, rows):
    lake.append(LOG, rows(A))
    lake.create_branch("dev")
    lake.replace(LOG, rows(B), "dev")
    lake.append(LOG, rows(C))
    with pytest.raises(MergeConflictError):
        merge(lake, "dev")
    assert merge(lake, "dev", prefer="source").conflicts == 1
    assert_rows_equal(lake.read(LOG), [B])


def test_schema_change_merges_with_appends_unless_audit_fails(lake, rows):
    lake.append(LOG, rows(A))
    lake.append(ITEMS, rows(A))
    lake.create_branch("dev")
    with lake.transaction("dev", "Rename and drop") as transaction:
        transaction.alter("log", lambda table: table.rename_column("amount", "price"))
        transaction.drop("items")
    lake.append(LOG, rows(D))

    def failing_audit(transaction):
        raise QualityGateError(f"{transaction.read('log').count()} rows")

    with pytest.raises(QualityGateError, match="2 rows"):
        merge(lake, "dev", audit=failing_audit)
    assert lake.tables() == ["items", "log"]
    merge(lake, "dev")
    assert lake.tables() == ["log"] and rows_of(lake.read("log"), "price") == [
        (1.0,),
        (4.0,),
    ]
