"""Row-level change data capture across commits, at a cost proportional to the number of changed rows.

Appends are read from the parts they added, and deletes and updates from the change records they
wrote. Old and new parts are compared only when a commit replaced parts without change records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.errors import CatalogConstraintError
from tierlake.frames import create_local_df
from tierlake.functions.columns import first_matching_label, named
from tierlake.operators.narrowing import DuplicateKeyFilter
from tierlake.scratch import materialize
from tierlake.warehouse import parts as P
from tierlake.warehouse.catalog import TableVersion
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.tables import Table

# Audit columns record when a row was written and are not part of its business data.
AUDIT_TIMESTAMP_COLUMNS = ("processed_at", "created_at")

_CHANGE_SIGN_EXPR = f"IF({P.CHANGE} IN ('{P.DELETED}', '{P.REPLACED}'), -1, 1)"


class RowDelta(NamedTuple):
    """A part with added rows (``sign`` 1), removed rows (-1) or change records (0). ``turn`` is its sequence number."""

    part: str
    sign: int
    turn: int


def read_unshared_files(
    lake: Lakehouse, old: TableVersion, new: TableVersion
) -> tuple[DataFrame, DataFrame]:
    """Read the files unique to ``old`` and the files unique to ``new``, both with the schema of ``new``."""
    removed = P.diff_part_paths(old.parts, new.parts)
    added = P.diff_part_paths(new.parts, old.parts)
    return lake.store.read_parts(new.table, removed), lake.store.read_parts(
        new.table, added
    )


def get_deltas_between(
    lake: Lakehouse, table: Table, old_id: int | None, new_id: int
) -> list[RowDelta]:
    """Return the deltas from commit ``old_id`` (an empty table if None) to ``new_id``. Reads metadata only."""

    def get_version(commit_id: int | None) -> TableVersion:
        return (
            commit_id is not None
            and lake.catalog.resolve(commit_id).tables.get(table.name)
            or TableVersion(table)
        )

    old, new, deltas = get_version(old_id), get_version(new_id), []
    for commit in lake.catalog.log(new_id) if old.parts else ():
        after = get_version(commit.commit_id)
        before = get_version(commit.parent_id)
        if after.digest == old.digest:
            return deltas
        if not before.parts or (steps := after.steps_from(before)) is None:
            break
        deltas += [
            RowDelta(step.part, int(step.is_append), -offset)
            for offset, step in enumerate(steps[::-1], len(deltas))
        ]
    return [
        RowDelta(part, sign, 0)
        for sign, a, b in ((-1, old, new), (1, new, old))
        for part in a.parts_not_in(b)
    ]


def read_deltas(
    lake: Lakehouse, table: Table, deltas: Sequence[RowDelta], sign: int
) -> DataFrame:
    """Read the rows that ``deltas`` added (``sign`` 1) or removed (-1). A row added and then removed is in both."""
    df = lake.store.read_parts(
        table, [delta.part for delta in deltas if delta.sign == sign]
    )
    if change_parts := [delta.part for delta in deltas if not delta.sign]:
        changes_df = lake.store.read_changes(table, change_parts).filter(
            f"{_CHANGE_SIGN_EXPR} = {sign}"
        )
        df = df.union(changes_df.drop(P.CHANGE, P.FILE))
    return df


def read_change_feed(
    lake: Lakehouse, table: Table, commit_ids: Sequence[int], since: int | None = None
) -> DataFrame:
    """Read the rows added (``sign`` 1) or removed (-1) at each commit, starting from ``since`` or an empty table.

    ``step`` is the commit's index in ``commit_ids``, and ``turn`` orders the deltas within a step.
    Each directory is scanned once, regardless of the number of commits.
    """
    commit_pairs = enumerate(pairwise([since, *commit_ids]))
    deltas = [
        (step, *delta)
        for step, pair in commit_pairs
        for delta in get_deltas_between(lake, table, *pair)
    ]
    data_dirs, change_dirs = (
        {P.folder_of(part) for _, part, sign, _ in deltas if bool(sign) == is_data}
        for is_data in (True, False)
    )
    scans = [
        lake.store.read_parts(table, sorted(data_dirs), with_file=True).withColumn(
            P.CHANGE, F.lit("")
        )
    ]
    scans += (
        [lake.store.read_changes(table, sorted(change_dirs))] if change_dirs else []
    )
    step_rows = {
        (P.get_part_label(part), tuple(P.get_excluded_files(part)), step, *delta)
        for step, part, *delta in deltas
    }
    steps_df = create_local_df(
        lake.spark,
        step_rows,
        "_part string, _retired array<string>, step int, _sign int, turn int",
    )
    # Parsing a file path costs more than reading a row, so do it once per file.
    files_df = lake.store.files_in(sorted(data_dirs | change_dirs)).join(
        steps_df, P.file_part_label_column() == F.col("_part")
    )
    active_files_df = files_df.filter(
        f"NOT array_contains(_retired, substring_index({P.FILE}, '/', -1))"
    )
    feed_df = reduce(DataFrame.unionByName, scans).join(
        F.broadcast(active_files_df), P.FILE
    )
    sign = F.expr(f"IF(_sign = 0, {_CHANGE_SIGN_EXPR}, _sign) AS sign")
    return feed_df.select(*map(named, table.columns), "step", "turn", sign)


def get_before_after_values(
    feed_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``old`` and ``new`` values per ``step`` and unique ``key``, or null where the row did not exist."""
    row = F.struct(*map(named, value_cols), F.lit(True).alias("_present"))
    order = F.expr("4 * turn + sign")
    return feed_df.groupBy(*map(named, key), "step").agg(
        F.min_by(F.when(F.col("sign") < 0, row), order).alias("old"),
        F.max_by(F.when(F.col("sign") > 0, row), order).alias("new"),
    )


def get_row_changes(
    lake: Lakehouse,
    table: Table,
    commit_ids: Sequence[int],
    key: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``change`` per ``step`` and unique ``key``: ``insert``, ``delete`` or ``update`` of ``value_cols``."""
    return DataFrame.union(
        *_split_changes_by_key_frequency(
            read_change_feed(lake, table, commit_ids), key, value_cols
        )
    )


def _split_changes_by_key_frequency(
    feed_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the changes for keys that occur once, which need no shuffle, and for the rest, partitioned by key."""
    lazy_filter = DuplicateKeyFilter.across([feed_df], key)
    key_filter = replace(lazy_filter, bitmap=materialize(lazy_filter.bitmap))
    single_df = key_filter.lone(feed_df).select(
        *map(named, key), "step", F.expr("IF(sign > 0, 'insert', 'delete') AS change")
    )
    return single_df, _net_changes(key_filter.repeated(feed_df), key, value_cols)


def _net_changes(
    feed_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    # A key has at most a few changes per step. Partitioning by key alone avoids a second shuffle to aggregate steps.
    feed_df = feed_df.repartition(*map(named, key))
    # Group by the value columns and aggregate only numbers, so Spark can use a hash aggregate instead of sorting.
    sequence = F.expr("2 * turn + int(sign > 0)")
    versions_df = feed_df.groupBy(
        *map(named, key), "step", *map(named, value_cols)
    ).agg(F.min(sequence).alias("_first"), F.max(sequence).alias("_last"))
    existed_before = F.min("_first") % 2 == 0
    exists_after = F.max("_last") % 2 != 0
    is_unchanged = F.expr("max(_last - _first) = max(_last) - min(_first)")
    change = F.when(existed_before & exists_after, F.when(~is_unchanged, "update"))
    change = change.when(exists_after, "insert").when(existed_before, "delete")
    return (
        versions_df.groupBy(*map(named, key), "step")
        .agg(change.alias("change"))
        .filter("change IS NOT NULL")
    )


def blame(
    lake: Lakehouse,
    table: str,
    branch: str,
    key: Sequence[str] = (),
    ignore: Sequence[str] = AUDIT_TIMESTAMP_COLUMNS,
) -> DataFrame:
    """Summarize the commits on ``branch`` that inserted or updated each row of a table.

    Returns the row's ``key`` (the table key by default), ``change_count`` and ``first_commit_id``, plus
    ``last_commit_id``, ``committed_at``, ``author`` and ``last_change`` for the latest such commit. Commits
    that only rewrote the row, or only changed tracking columns or those in ``ignore``, are not counted.
    """
    table_def = lake.version(table, branch).table
    key = key or table_def.key
    if not key:
        raise CatalogConstraintError(
            f"{table} has no key; name the columns that identify a row"
        )
    commits = list(lake.catalog.log(branch))[::-1]
    value_cols = [
        name
        for name in table_def.columns
        if name not in (*key, *ignore, *table_def.tracking)
    ]
    feed_df = read_change_feed(
        lake, table_def, [commit.commit_id for commit in commits]
    )
    single_df, repeated_df = _split_changes_by_key_frequency(feed_df, key, value_cols)
    upsert_step = F.when(F.col("change") != "delete", F.col("step"))

    def is_last_change(change_type: str) -> Column:
        return F.max(F.when(F.col("change") == change_type, F.col("step"))) == F.max(
            "step"
        )

    summary_df = repeated_df.groupBy(*map(named, key)).agg(
        F.count(upsert_step).alias("change_count"),
        F.min(upsert_step).alias("first_step"),
        F.max("step").alias("step"),
        first_matching_label(
            {change: is_last_change(change) for change in ("insert", "update")}
        ).alias("last_change"),
    )
    commit_rows = [
        (step, commit.commit_id, commit.committed_at, commit.author)
        for step, commit in enumerate(commits)
    ]
    last_commits_df = create_local_df(
        lake.spark,
        commit_rows,
        "step int, last_commit_id bigint, committed_at timestamp_ntz, author string",
    )
    first_commits_df = create_local_df(
        lake.spark,
        (row[:2] for row in commit_rows),
        "first_step int, first_commit_id bigint",
    )
    insert_only_df = single_df.filter("change = 'insert'").select(
        *map(named, key), F.lit(1), "step", "step", "change"
    )
    current_df = summary_df.filter("last_change IS NOT NULL").union(insert_only_df)
    return (
        current_df.join(first_commits_df, "first_step")
        .join(last_commits_df, "step")
        .drop("step", "first_step")
    )
