"""Warehouse metadata reports: table row counts, refs and commit history."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tierlake.errors import TierlakeError
from tierlake.frames import create_local_df
from tierlake.warehouse.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# Exceptions raised on read when a table does not exist or its files are missing or corrupt.
READ_ERRORS = (TierlakeError, PySparkException, Py4JJavaError)

_MAX_CONCURRENT_TABLES = 4


def count_rows(lake: Lakehouse, table_name: str, ref: str) -> int | None:
    """Return the table's row count, or None if it cannot be read."""
    try:
        return lake.read(table_name, ref).count()
    except READ_ERRORS as error:
        log.warning(
            "%s on %s cannot be read: %s", table_name, ref, str(error).splitlines()[0]
        )
        return None


def table_stats(
    lake: Lakehouse, tables: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Return the ``row_count`` of each (branch, table) pair, defaulting to all tables on all refs.

    Unreadable tables are flagged in the result without failing the report.
    """
    if tables is None:
        tables = [
            (ref, name)
            for ref in sorted(lake.catalog.refs())
            for name in lake.tables(ref)
        ]
    pairs = list(tables)
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        row_counts = list(
            pool.map(lambda pair: count_rows(lake, pair[1], pair[0]), pairs)
        )
    return create_local_df(
        lake.spark,
        [(*pair, count is not None, count) for pair, count in zip(pairs, row_counts)],
        "branch string, table_name string, readable boolean, row_count bigint",
    )


def list_refs(lake: Lakehouse) -> DataFrame:
    """List every branch and tag with its head commit and table names."""
    refs = sorted(lake.catalog.refs().items())
    return create_local_df(
        lake.spark,
        [(name, *ref, lake.tables(ref.commit_id)) for name, ref in refs],
        "ref_name string, ref_type string, commit_id bigint, tables array<string>",
    )


def commit_log(lake: Lakehouse, ref: str | int) -> DataFrame:
    """Return the commit history of ``ref``, newest first, with authors, timestamps and changed tables."""
    entries = []
    for commit in lake.catalog.log(ref):
        parent_tables = (
            {}
            if commit.parent_id is None
            else lake.catalog.resolve(commit.parent_id).tables
        )
        changed_tables = sorted(
            n
            for n in {*parent_tables, *commit.tables}
            if parent_tables.get(n) != commit.tables.get(n)
        )
        entries.append(
            (
                commit.commit_id,
                commit.merged_id,
                commit.committed_at,
                commit.author,
                commit.message,
                changed_tables,
            )
        )
    return create_local_df(
        lake.spark,
        entries,
        "commit_id bigint, merged_id bigint, committed_at timestamp_ntz, author string, "
        "message string, changed_tables array<string>",
    )
