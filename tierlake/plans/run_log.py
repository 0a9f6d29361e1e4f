"""Log of pipeline runs and their stages, with per-run history derived from the warehouse alone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.frames import create_local_df
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.changes import (
    AUDIT_TIMESTAMP_COLUMNS,
    blame,
    read_change_feed,
    get_row_changes,
)

DONE = "done"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"

# The log has its own branch so that rolling back a layer does not erase it.
RUNS_BRANCH = "runs"

RUN_LOG = Table.declare(
    "run_log",
    {
        "run_no": S.INT,
        "run_time": S.TIMESTAMP,
        "table_name": S.STRING,
        "outcome": S.STRING,
        "seconds": S.DOUBLE,
        "started_at": S.TIMESTAMP,
        "branch": S.STRING,
        "commit_before": S.LONG,
        "commit_after": S.LONG,
    },
    optional=["started_at"],
)

_HISTORY_SCHEMA = "run_no int, table_name string, row_count bigint, inserted bigint, updated bigint, deleted bigint"


class StageResult(NamedTuple):
    """The outcome of a stage, with its branch's head commit before and after it ran."""

    table_name: str
    outcome: str
    seconds: float
    started_at: datetime | None
    branch: str
    commit_before: int
    commit_after: int


def record_run(
    lake: Lakehouse, run_time: datetime, results: Sequence[StageResult]
) -> None:
    """Append a run's stage results under the next run number. A no-op rerun of the last run is not logged."""
    lake.create_branch(RUNS_BRANCH)
    metadata = lake.marks(RUN_LOG, RUNS_BRANCH)
    is_noop = all(
        result.commit_after == result.commit_before and result.outcome != FAILED
        for result in results
    )
    if is_noop and metadata.get("run_time") == run_time.isoformat():
        return
    run_no = int(metadata.get("runs", 0)) + 1
    entries_df = create_local_df(
        lake.spark, [(run_no, run_time, *result) for result in results], RUN_LOG.schema
    )
    with lake.transaction(RUNS_BRANCH, f"Log run {run_no}") as transaction:
        transaction.append(RUN_LOG, entries_df.coalesce(1))
        transaction.mark(RUN_LOG, "runs", run_no)
        transaction.mark(RUN_LOG, "run_time", run_time.isoformat())


def run_history(lake: Lakehouse) -> DataFrame:
    """Return the resulting ``row_count`` and the ``inserted``, ``updated`` and ``deleted`` counts per run and table.

    Counts are derived from the stored table versions. Keyed tables count changed keys; unkeyed tables
    count net rows added or removed. Only silver reports ``updated``; audit timestamp changes are ignored.
    """
    stages = sorted(lake.read(RUN_LOG, RUNS_BRANCH).collect())
    history_dfs = [create_local_df(lake.spark, [], _HISTORY_SCHEMA)]
    for name in sorted({stage.table_name for stage in stages}):
        table_stages = [
            stage
            for stage in stages
            if stage.table_name == name and lake.has_table(name, stage.commit_after)
        ]
        if not table_stages:
            continue
        # Odd steps are logged runs; even steps cover changes made to the table between runs.
        commit_ids = [
            commit_id
            for stage in table_stages
            for commit_id in (stage.commit_before, stage.commit_after)
        ]
        counts_df = _count_changes_per_step(
            lake,
            lake.version(name, commit_ids[-1]).table,
            commit_ids,
            table_stages[-1].branch == S.SILVER,
        )
        step_runs = [
            (step, table_stages[step // 2].run_no if step % 2 else None)
            for step in range(len(commit_ids))
        ]
        steps_df = create_local_df(lake.spark, step_runs, "step int, run_no int").join(
            counts_df, "step", "left"
        )
        steps_df = steps_df.fillna(0, counts_df.columns)
        row_count = F.sum(F.col("inserted") - F.col("deleted")).over(
            Window.partitionBy("table_name").orderBy("step")
        )
        updated_count = F.when(
            F.lit(table_stages[-1].branch == S.SILVER), F.col("updated")
        )
        table_history_df = steps_df.withColumn("table_name", F.lit(name)).withColumns(
            {"row_count": row_count, "updated": updated_count}
        )
        history_dfs.append(
            table_history_df.filter("run_no IS NOT NULL").select(
                *history_dfs[0].columns
            )
        )
    return reduce(DataFrame.union, history_dfs)


def blame_runs(
    lake: Lakehouse, table: str, branch: str, key: Sequence[str] = ()
) -> DataFrame:
    """Return ``blame`` with ``first_run_no`` and ``last_run_no``, which are null for commits outside a logged run."""
    commits_df = (
        lake.read_or_empty(RUN_LOG, RUNS_BRANCH)
        .filter("commit_after <> commit_before")
        .select("commit_after", "run_no")
    )
    blame_df = blame(lake, table, branch, key)
    for prefix in ("first", "last"):
        blame_df = blame_df.join(
            commits_df.toDF(f"{prefix}_commit_id", f"{prefix}_run_no"),
            f"{prefix}_commit_id",
            "left",
        )
    return blame_df


def _count_changes_per_step(
    lake: Lakehouse, table: Table, commit_ids: Sequence[int], include_updates: bool
) -> DataFrame:
    if table.key:
        value_columns = [
            name
            for name in table.values
            if include_updates
            and name not in (*AUDIT_TIMESTAMP_COLUMNS, *table.tracking)
        ]
        change_types = {"inserted": "insert", "updated": "update", "deleted": "delete"}
        changes_df = get_row_changes(lake, table, commit_ids, table.key, value_columns)
        return changes_df.groupBy("step").agg(
            *(
                F.count_if(F.col("change") == change_type).alias(output_col)
                for output_col, change_type in change_types.items()
            )
        )
    net_change = F.sum("sign")
    zero = F.lit(0).cast("bigint")
    return (
        read_change_feed(lake, table, commit_ids)
        .groupBy("step")
        .agg(
            F.greatest(net_change, zero).alias("inserted"),
            zero.alias("updated"),
            F.greatest(-net_change, zero).alias("deleted"),
        )
    )
