"""Test merging branches with divergent schema changes to the same table."""

import pytest

from tests.support import get_parquet_mtimes, create_df
from tierlake import Table
from tierlake import schemas as S
from tierlake.warehouse.merging import merge
from tierlake.warehouse.schema_merging import merge_definitions

LOG = Table.declare("log", {"id": S.STRING, "a": S.INT, "b": S.INT})
ITEMS = Table.declare(
    "log", {"id": S.STRING, "a": S.INT, "b": S.INT}, key=["id"]
).partitioned_by("b")


def changed(table, *changes):
    """Apply column changes in order: ``old>new`` renames, ``-name`` drops and ``+name`` adds."""
    for change in changes:
        if change[0] == "+":
            table = table.add_column(change[1:], S.INT)
        else:
            table = (
                table.drop_column(change[1:])
                if change[0] == "-"
                else table.rename_column(*change.split(">"))
            )
    return table


def evolve_schema(lake, branch, changes, *rows):
    lake.create_branch(branch)
    with lake.transaction(branch, "Evolve") as transaction:
        transaction.alter("log", lambda table: changed(table, *changes))
        new_table = transaction.version("log").table
        (transaction.upsert if new_table.key else transaction.append)(
            "log", create_df(lake.spark, rows, new_table)
        )


@pytest.mark.parametrize(
    ("source", "target", "columns", "clash"),
    [
        (["a>x"], ["b>y", "+c"], ["id", "x", "y", "c"], None),
        (["a>x", "-b"], ["a>x", "-b"], ["id", "x"], None),
        (["a>t", "b>a", "t>b"], ["+c"], ["id", "b", "a", "c"], None),
        (["a>x", "x>a"], ["a>y"], ["id", "y", "b"], None),
        (["-a", "+a"], ["+c"], ["id", "b", "a", "c"], None),
        (
            ["a>x"],
            ["a>y"],
            ["id", "y", "b"],
            "column a is called x on the source and called y on the target",
        ),
        (
            ["-a"],
            ["a>y"],
            ["id", "y", "b"],
            "column a is dropped on the source and called y on the target",
        ),
        (
            ["+c"],
            ["+C"],
            ["id", "a", "b", "c_source", "C"],
            "two different columns are called c",
        ),
        (
            ["a>x"],
            ["b>x"],
            ["id", "x_source", "x"],
            "two different columns are called x",
        ),
    ],
)
def test_merge_definitions_matches_columns_by_identity(source, target, columns, clash):
    source_table = changed(LOG, *source)
    target_table = changed(LOG, *target)
    merged = merge_definitions(LOG, source_table, target_table)
    assert (merged.table.columns, merged.clashes) == (columns, [clash] * bool(clash))
    reverse_merged = merge_definitions(
        LOG, target_table, source_table, prefer="source"
    ).table
    assert sorted(
        name.replace("_target", "_source") for name in reverse_merged.columns
    ) == sorted(columns)


def test_merge_definitions_returns_none_for_mismatched_keys_or_types():
    assert merge_definitions(LOG, ITEMS, LOG) is None
    assert merge_definitions(LOG, Table.declare("log", {"id": S.INT}), LOG) is None
