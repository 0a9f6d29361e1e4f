"""Audit trail, blame, row history and per-commit data quality metrics.

A key has at most one log entry per commit, so window partition size is bounded by the history
depth, even for a hot key that is rewritten in every commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.history.tables import VersionedTable
from tierlake.history.versions import History, Version, log_entry_row
from tierlake.operators.diff import change_type

_CHANGE_TYPES = {
    "inserted": "insert",
    "updated": "update",
    "deleted": "delete",
    "unchanged": None,
}


def with_previous_entry(history: History, table: VersionedTable) -> DataFrame:
    """Return the key, ``commit_id``, ``row`` and ``previous`` for each log entry of a known commit on any branch.

    ``previous`` is a struct of the key's ``commit_id`` and ``row`` as of the parent commit, or null.
    It is on the commit's own line in the graph or on one of a few ancestor lines, so each entry needs
    one lookup per line. This avoids a self-join of the log.
    """
    lookups_df = (
        history.log(table)
        .select("commit_id", table.key, log_entry_row(table).alias("row"))
        .join(history.graph.lookups(), "commit_id")
        .repartition(table.key)
    )
    window = (
        Window.partitionBy(table.key, "line_id")
        .orderBy("place", "hop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate = F.last(
        F.when(F.col("hop") == 0, F.struct("commit_id", "row")), ignorenulls=True
    ).over(window)
    nearest = F.min_by(
        F.struct("row", F.col("found").alias("previous")),
        F.struct(F.col("found").isNull(), "hop"),
    )
    entries_df = (
        lookups_df.withColumn("found", candidate)
        .groupBy(table.key, "commit_id")
        .agg(nearest.alias("nearest"))
    )
    return entries_df.select(table.key, "commit_id", "nearest.*")


def count_changes_by_commit(history: History, table: VersionedTable) -> DataFrame:
    """Count inserted, updated, deleted and unchanged rows for each commit with log entries, on any branch."""
    operation = change_type(F.col("previous.row"), F.col("row"))
    entries_df = with_previous_entry(history, table).select(
        "commit_id", operation.alias("kind")
    )
    return entries_df.groupBy("commit_id").agg(
        *(
            F.count_if(F.col("kind").eqNullSafe(operation)).alias(name)
            for name, operation in _CHANGE_TYPES.items()
        )
    )


def build_audit_trail(history: History, table: VersionedTable) -> DataFrame:
    """Return every commit with its timestamp, author, message and change counts."""
    return history.commits.join(
        count_changes_by_commit(history, table), "commit_id", "left"
    ).select(
        "commit_id",
        "committed_at",
        "author",
        "message",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _CHANGE_TYPES),
    )


def get_version_changes(
    history: History, table: VersionedTable, version: Version
) -> DataFrame:
    """Return the log entries in a version's commit chain that changed a row, with ``row`` and ``previous``."""
    previous_row = F.lag("row").over(Window.partitionBy(table.key).orderBy("commit_no"))
    return (
        history.log_along(table, version)
        .select("commit_id", "commit_no", table.key, log_entry_row(table).alias("row"))
        .withColumn("previous", previous_row)
        .filter(~F.col("row").eqNullSafe(F.col("previous")))
    )


def blame(history: History, table: VersionedTable, version: Version) -> DataFrame:
    """Return the last modifying commit and the change count for each key present at ``version``.

    No-op updates are ignored, and deletes are not counted.
    """
    is_upsert = F.col("row").isNotNull()
    latest_df = (
        get_version_changes(history, table, version)
        .groupBy(table.key)
        .agg(
            F.max_by(F.when(is_upsert, F.col("commit_id")), "commit_no").alias(
                "commit_id"
            ),
            F.count_if(is_upsert).alias("change_count"),
        )
    )
    return _with_commit_metadata(
        latest_df, history, "commit_id", author="author", committed_at="committed_at"
    ).select(table.key, "commit_id", "author", "committed_at", "change_count")


def build_row_history(
    history: History, table: VersionedTable, version: Version
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per commit range in which a key existed unchanged.

    ``to_commit_id`` and ``valid_to`` come from the commit that closed the range, and are null for
    the current row.
    """
    key_window = Window.partitionBy(table.key).orderBy("commit_no")
    ranges_df = (
        get_version_changes(history, table, version)
        .withColumn("to_commit_id", F.lead("commit_id").over(key_window))
        .filter(F.col("row").isNotNull())
        .withColumnRenamed("commit_id", "from_commit_id")
    )
    with_start_df = _with_commit_metadata(
        ranges_df, history, "from_commit_id", valid_from="committed_at"
    )
    with_end_df = _with_commit_metadata(
        with_start_df, history, "to_commit_id", "left", valid_to="committed_at"
    )
    return with_end_df.select(
        table.key, "from_commit_id", "to_commit_id", "valid_from", "valid_to", "row.*"
    )


def quality_by_commit(
    history: History, table: VersionedTable, version: Version, is_invalid: Column
) -> DataFrame:
    """Return ``row_count`` and ``bad_rows`` after each commit in a chain, flagging increases in ``bad_rows``.

    To avoid rebuilding snapshots, each log entry contributes a delta for its key. Deltas are summed
    by commit, so the running totals are computed over just one row per commit.
    """
    is_present = ~F.col("is_delete")
    flags = {
        "row_count": is_present,
        "bad_rows": is_present & is_invalid.eqNullSafe(True),
    }
    key_window = Window.partitionBy(table.key).orderBy("commit_no")
    deltas_df = (
        history.log_along(table, version)
        .select(
            "commit_id",
            "commit_no",
            table.key,
            *(flag.cast("int").alias(name) for name, flag in flags.items()),
        )
        .withColumns(
            {name: F.col(name) - F.lag(name, 1, 0).over(key_window) for name in flags}
        )
        .groupBy("commit_id")
        .agg(*(F.sum(name).alias(name) for name in flags))
    )
    cumulative_window = Window.orderBy("commit_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        history.chain(version)
        .join(deltas_df, "commit_id", "left")
        .fillna(0, list(flags))
        .select(
            "commit_id",
            "commit_no",
            *(F.sum(name).over(cumulative_window).alias(name) for name in flags),
            (F.col("bad_rows") > 0).alias("is_regression"),
        )
    )


def _with_commit_metadata(
    df: DataFrame, history: History, join_key: str, how: str = "inner", **columns: str
) -> DataFrame:
    """Join commit metadata on ``join_key``. ``columns`` maps output names to commit columns."""
    metadata_cols = (F.col(column).alias(alias) for alias, column in columns.items())
    commits_df = history.commits.select(
        F.col("commit_id").alias(join_key), *metadata_cols
    )
    return df.join(history.graph.for_join(commits_df), join_key, how)
