"""Dry-run merge previews for reviewing open branches before any of them is merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.frames import create_local_df
from tierlake.history.releases import find_open_branches
from tierlake.history.tables import COMMITS, CUSTOMERS, ORDERS, REFS, VersionedTable
from tierlake.history.versions import History
from tierlake.operators.bases import iter_base_commits, find_merge_base, with_merge_base
from tierlake.operators.cells import RowVersion, incoming_changes
from tierlake.sources.landing import read_source
from tierlake.warehouse import MAIN, Table

_VALUE_COLUMNS = S.ORDER_VALUE_FIELDS | S.CUSTOMER_VALUE_FIELDS

# Landing tables for a history in which orders and customers share one change log.
REVIEW_COMMITS = replace(COMMITS, name="review_commits")
REVIEW_REFS = replace(REFS, name="review_refs")
REVIEW_VERSIONS = Table.declare(
    "review_versions",
    {
        "commit_id": S.LONG,
        "row_key": S.STRING,
        "is_order": S.BOOLEAN,
        "is_delete": S.BOOLEAN,
        **_VALUE_COLUMNS,
    },
    optional=_VALUE_COLUMNS,
)

# Number of branches batched into one log scan. Larger batches would make the rows too wide.
BRANCHES_PER_SCAN = 16

_COUNT_EXPRESSIONS = {
    "incoming_rows": "count(*)",
    "contested_rows": "count_if(NOT target <=> base OR size(undecided) > 0)",
    "conflicting_rows": "count_if(is_conflict)",
    "conflicts": "sum(size(conflicts))",
}


def load_review_history(
    spark: SparkSession, landing_dir: str, lenient: bool = False
) -> History:
    """Load a history from the ``review_`` tables in a landing directory."""

    def read_table(table: Table) -> DataFrame:
        if table in (COMMITS, REFS):
            return read_source(
                spark, landing_dir, REVIEW_COMMITS if table == COMMITS else REVIEW_REFS
            )
        versioned_table = ORDERS if table == ORDERS.log else CUSTOMERS
        entries_df = read_source(spark, landing_dir, REVIEW_VERSIONS).filter(
            F.col("is_order") == (versioned_table == ORDERS)
        )
        return entries_df.withColumn(versioned_table.key, F.col("row_key")).select(
            *table.columns
        )

    return History(read_table, lenient)


def preview_merges(
    history: History, tables: Sequence[VersionedTable], target: str = MAIN
) -> DataFrame:
    """Preview a cell-level merge into the current ``target``, per open branch and table. Nothing is written.

    ``incoming_rows`` counts the keys that the branch changed and that differ from the target. Of these,
    ``contested_rows`` also changed on the target and would block a row-level merge. Only
    ``conflicting_rows`` block a cell-level merge; ``conflicts`` counts the cells or whole rows to resolve.
    """
    branch_names = [
        name for (name,) in find_open_branches(history, target, exclude=()).collect()
    ]
    heads = list(zip(branch_names, history.resolve(*branch_names)))
    default_rows = (
        (name, table.name, *[0] * len(_COUNT_EXPRESSIONS))
        for name in branch_names
        for table in tables
    )
    schema = ", ".join(
        [
            "ref_name string, table_name string",
            *(f"{name} bigint" for name in _COUNT_EXPRESSIONS),
        ]
    )
    count_dfs = (
        _preview_table_merges(
            history, table, dict(heads[offset : offset + BRANCHES_PER_SCAN]), target
        )
        for table in tables
        for offset in range(0, len(heads), BRANCHES_PER_SCAN)
    )
    report_df = reduce(
        DataFrame.unionByName,
        count_dfs,
        create_local_df(history.commits.sparkSession, default_rows, schema),
    )
    return report_df.groupBy("ref_name", "table_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS)
    )


def _preview_table_merges(
    history: History, table: VersionedTable, heads: Mapping[str, int], target: str
) -> DataFrame:
    (target_id,) = history.resolve(target)
    bases = {
        f"base_{i}": find_merge_base(history.graph, [head], [target_id])
        for i, head in enumerate(heads.values())
    }
    base_commits = {
        label: commit_id
        for name, base in bases.items()
        for label, commit_id in iter_base_commits(base, name)
    }
    source_commits = {f"source_{i}": head for i, head in enumerate(heads.values())}
    states_df = history.states(
        table, target=target_id, **base_commits, **source_commits
    )
    branch_structs = []
    for name, source, (label, base) in zip(heads, source_commits, bases.items()):
        states_df, base_version = with_merge_base(states_df, base, label, table.values)
        fields = map(
            F.expr,
            (
                f"{source} AS source",
                f"{base_version.row} AS base",
                f"{base_version.undecided} AS undecided",
            ),
        )
        branch_structs.append(F.struct(F.lit(name).alias("ref_name"), *fields))
    unpivoted_df = states_df.select("target", F.inline(F.array(*branch_structs)))
    incoming_df = incoming_changes(
        unpivoted_df, by_cell=True, base=RowVersion("base", "undecided")
    )
    return incoming_df.groupBy("ref_name", F.lit(table.name).alias("table_name")).agg(
        *(
            F.expr(f"{count_expr} AS {name}")
            for name, count_expr in _COUNT_EXPRESSIONS.items()
        )
    )
