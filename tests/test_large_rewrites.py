"""Test that rewriting large files avoids shuffling unchanged rows."""

import pytest

from tests.support import (
    assert_rows_equal,
    get_parquet_mtimes,
    create_df,
    get_executed_plan,
    settings,
)
from tierlake import Table
from tierlake import schemas as S
from tierlake.warehouse import compaction, parts

ITEMS = Table.declare(
    "items", {"id": S.INT, "part": S.INT, "value": S.STRING}, key=["id"]
)
ROWS = [(key, key % 2, "old") for key in range(200)]


@pytest.fixture(autouse=True)
def no_file_is_small(monkeypatch):
    monkeypatch.setattr(parts, "SMALL_FILE_BYTES", 0, raising=False)


def test_compaction_shuffles_only_for_bin_packing(spark, lake, monkeypatch):
    lake.append(ITEMS, create_df(spark, ROWS, ITEMS, 3))
    plans, original_write = [], parts.PartStore.write

    def write_spy(store, table, df, *args):
        plans.append(get_executed_plan(df))
        return original_write(store, table, df, *args)

    monkeypatch.setattr(parts.PartStore, "write", write_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert compaction.compact(lake, ITEMS)
    assert "SortMergeJoin" not in plans[0]
    assert_rows_equal(lake.read(ITEMS), ROWS)
