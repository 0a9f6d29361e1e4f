"""Test replica verification and repair against full row comparisons, using synthetic faults."""

import random

import pytest

from tests import awkward_data
from tests.support import assert_rows_equal, create_df, rows_of
from tierlake import Table
from tierlake.errors import CatalogConstraintError
from tierlake.sources.landing import ORDER_FEED
from tierlake.warehouse.compaction import list_data_files
from tierlake.warehouse.replicas import repair_replica, verify_replica

REPLICA_TABLE = Table.holding("copy", ORDER_FEED.schema)


def test_verify_compares_only_suspect_rows_and_repair_rewrites_one_file(spark, lake):
    primary_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "id % 7 AS value"
    )
    table = Table.holding("copy", primary_df.schema, key=["id"])
    lake.append(
        table,
        primary_df.filter("id <> 150000").selectExpr(
            "id", "IF(id = 5, -1, value) AS value"
        ),
    )
    files_before = set(rows_of(list_data_files(lake, table)))
    result = verify_replica(primary_df, lake, "copy", level_bits=7)
    assert rows_of(result.differences()) == [(150_000, 1, 0, 0), (5, 1, 1, 1)]
    assert (result.suspects.bits, result.suspects.count) == (
        14,
        2,
    ) and result.suspects.share < 0.001
    assert result.copies.count() < 100
    repair_replica(lake, result)
    assert (
        len(files_before - set(rows_of(list_data_files(lake, table)))) == 1
        and verify_replica(primary_df, lake, "copy").agrees
    )


def test_repair_keeps_correct_row_for_duplicate_replica_keys(spark, lake):
    primary_df = create_df(spark, [(1, "right"), (2, "right")], "id int, value string")
    table = Table.holding("copy", primary_df.schema, key=["id"])
    lake.append(
        table,
        create_df(
            spark, [(1, "right"), (1, "stale"), (2, "right"), (2, "right")], table
        ),
    )
    repair_replica(lake, verify_replica(primary_df, lake, "copy"))
    assert rows_of(lake.read(table)) == rows_of(primary_df)


@pytest.mark.parametrize(("wanted", "had"), [(0, 0), (3, 0), (0, 3)])
def test_repair_handles_empty_primary_or_replica(spark, lake, wanted, had):
    rows = awkward_data.orders(random.Random(4))
    lake.append(REPLICA_TABLE, create_df(spark, rows[:had], REPLICA_TABLE))
    with pytest.raises(CatalogConstraintError, match="no key"):
        verify_replica(create_df(spark, rows[:wanted], REPLICA_TABLE), lake, "copy")
    repair_replica(
        lake,
        verify_replica(
            create_df(spark, rows[:wanted], REPLICA_TABLE), lake, "copy", ["order_id"]
        ),
    )
    assert_rows_equal(lake.read(REPLICA_TABLE), rows[:wanted])
