"""Bronze layer: append-only ingestion of raw data, typed but otherwise unchanged."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake import schemas as S
from tierlake.sources import csv_lines, json_lines
from tierlake.sources.database import DatabaseTable, read_database
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.loading import load
from tierlake.warehouse.transaction import LoadCounts, Transaction

log = logging.getLogger(__name__)


def layer_transaction(
    lake: Lakehouse, layer: str, message: str
) -> AbstractContextManager[Transaction]:
    """Open a transaction on a layer's branch, creating the branch from main on first use."""
    lake.create_branch(layer)
    return lake.transaction(layer, message)


def rejected_lines_table(table: Table) -> Table:
    """Return the quarantine table for raw lines rejected from ``table``."""
    return Table.declare(
        f"{table.name}_line_rejects",
        {**S.SOURCE_LINE_FIELDS, "line": S.STRING, "reason": S.STRING},
    )


def rejected_files_table(table: Table) -> Table:
    """Return the table that records each file rejected from ``table`` and its first error."""
    columns = {
        "file_name": S.STRING,
        "bad_lines": S.LONG,
        "line_no": S.LONG,
        "reason": S.STRING,
    }
    return Table.declare(f"{table.name}_refused_files", columns)


def ingest_rows(
    lake: Lakehouse,
    table: Table,
    df: DataFrame,
    quarantine: bool = True,
    marks: Mapping[str, str] | None = None,
) -> LoadCounts:
    """Append typed rows. Rows missing a required field are quarantined, or fail the load if quarantine is off.

    If ``df`` has a delivery date column, the table tracks it and withdrawn dates are excluded.
    """
    table = table.with_tracking(
        {S.DELIVERED_ON: S.DATE} if S.DELIVERED_ON in df.columns else {}
    )
    with layer_transaction(lake, S.BRONZE, f"Load {table.name}") as transaction:
        counts = load(transaction, table, df, quarantine)
        for name, value in (marks or {}).items():
            transaction.mark(table, name, value)
    log.info("%s: appended %d rows", table.name, counts.loaded)
    return counts


def ingest_csv_files(lake: Lakehouse, table: Table, lines: DataFrame) -> LoadCounts:
    """Append records from raw CSV files, accepting or rejecting each file as a whole.

    A file with an invalid header or any malformed line is recorded in the rejected files table instead.
    Returns the counts of loaded records and rejected files.
    """
    records_df, rejected_df = csv_lines.judge_files(lines, table.schema)
    with layer_transaction(
        lake, S.BRONZE, f"Load CSV files into {table.name}"
    ) as transaction:
        loaded_count = transaction.append(table, records_df.drop("file_name"))
        return _log_load_counts(
            table,
            LoadCounts(
                loaded_count,
                transaction.append(rejected_files_table(table), rejected_df),
            ),
        )


def ingest_new_csv_files(lake: Lakehouse, table: Table, lines: DataFrame) -> LoadCounts:
    """Like ``ingest_csv_files``, but skip files already loaded. The table must store each row's ``file_name``.

    A rejected file is revalidated whenever it is resubmitted, and removed from the rejected files table once fixed.
    """
    loaded_files_table = Table.declare(
        f"{table.name}_files", {"file_name": S.STRING}, key=["file_name"]
    )
    csv_schema = StructType(
        [field for field in table.schema if field.name != "file_name"]
    )
    with layer_transaction(
        lake, S.BRONZE, f"Load new CSV files into {table.name}"
    ) as transaction:
        new_lines_df = lines.join(
            transaction.read(loaded_files_table), "file_name", "left_anti"
        )
        records_df, rejected_df = csv_lines.judge_files(new_lines_df, csv_schema)
        loaded_count = transaction.append(table, records_df)
        rejects_table = rejected_files_table(table)
        new_files_df = new_lines_df.select("file_name").distinct()
        transaction.append(
            loaded_files_table, new_files_df.join(rejected_df, "file_name", "left_anti")
        )
        previous_df = transaction.read(rejects_table)
        updated_df = previous_df.join(
            new_files_df, "file_name", "left_anti"
        ).unionByName(rejected_df)
        if (
            not updated_df.exceptAll(previous_df)
            .union(previous_df.exceptAll(updated_df))
            .isEmpty()
        ):
            transaction.replace(rejects_table, updated_df)
        return _log_load_counts(table, LoadCounts(loaded_count, rejected_df.count()))


def ingest_csv_lines(lake: Lakehouse, table: Table, lines: DataFrame) -> LoadCounts:
    """Append valid records from raw CSV files, and quarantine each invalid line with its rejection reason."""
    return _append_validated_lines(
        lake, table, csv_lines.judge_records(lines, table.schema)
    )


def ingest_json_lines(lake: Lakehouse, table: Table, lines: DataFrame) -> LoadCounts:
    """Append raw JSON objects that match the table schema, and quarantine the other lines."""
    json_schema = StructType(
        [field for field in table.schema if field.name not in S.SOURCE_LINE_FIELDS]
    )
    return _append_validated_lines(
        lake, table, json_lines.parse_objects(lines, json_schema)
    )


def ingest_database(lake: Lakehouse, table: Table, source: DatabaseTable) -> LoadCounts:
    """Append all rows of a database table."""
    return ingest_rows(lake, table, read_database(lake.spark, source, table.schema))


def _log_load_counts(table: Table, counts: LoadCounts) -> LoadCounts:
    if counts.rejected:
        log.error(
            "%s: refused %d files; see %s",
            table.name,
            counts.rejected,
            rejected_files_table(table).name,
        )
    log.info("%s: appended %d rows", table.name, counts.loaded)
    return counts


def _append_validated_lines(
    lake: Lakehouse, table: Table, validated_df: DataFrame
) -> LoadCounts:
    rejects_table = rejected_lines_table(table)
    with layer_transaction(
        lake, S.BRONZE, f"Load lines into {table.name}"
    ) as transaction:
        counts = transaction.append_sorted_out(
            table, rejects_table, validated_df, F.col("reason").isNotNull()
        )
    if counts.rejected:
        log.warning(
            "%s: %d bad lines went to %s",
            table.name,
            counts.rejected,
            rejects_table.name,
        )
    log.info("%s: appended %d rows", table.name, counts.loaded)
    return counts
