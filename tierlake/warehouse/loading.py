"""Load rows into tables with NOT NULL constraints."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import any_of, all_not_null, quoted, sql_text
from tierlake.functions.dates import is_date_in
from tierlake.warehouse.catalog import TableVersion
from tierlake.warehouse.tables import Table
from tierlake.warehouse.transaction import LoadCounts, Transaction

log = logging.getLogger(__name__)

_EXCLUDED_PREFIX = "excluded:"


def rejects_table_name(table: Table | str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table if isinstance(table, str) else table.name}_rejects"


def get_excluded_days(version: TableVersion, column: str) -> set[date]:
    """Return the values of a date ``column`` that are excluded from all loads into the table."""
    return set(
        map(
            date.fromisoformat, version.marks.get(_EXCLUDED_PREFIX + column, "").split()
        )
    )


def set_excluded_days(
    transaction: Transaction, table: Table, column: str, days: Collection[date]
) -> None:
    transaction.mark(table, _EXCLUDED_PREFIX + column, " ".join(sorted(map(str, days))))


def merge_table_properties(
    base: TableVersion, source: TableVersion, target: TableVersion
) -> dict[str, str]:
    """Three-way merge the table properties. Excluded days merge individually; other conflicts keep the target value."""
    properties = dict(target.marks)
    for key, value in source.marks.items():
        if key.startswith(_EXCLUDED_PREFIX):
            base_days, source_days, target_days = (
                set(version.marks.get(key, "").split())
                for version in (base, source, target)
            )
            properties[key] = " ".join(
                sorted(
                    (source_days & target_days)
                    | ((source_days | target_days) - base_days)
                )
            )
        elif properties.get(key) == base.marks.get(key):
            properties[key] = value
    return properties


def delete_excluded(
    transaction: Transaction, table_name: str, *versions: TableVersion
) -> None:
    """After merging ``versions``, delete rows for excluded days that at least one of them still allowed."""
    merged = transaction.version(table_name)
    for column in merged.table.columns:
        if days := get_excluded_days(merged, column) - set.intersection(
            *(get_excluded_days(v, column) for v in versions)
        ):
            transaction.delete(table_name, is_date_in(column, days))


def is_excluded(version: TableVersion, df: DataFrame) -> Column:
    return any_of(
        is_date_in(column, days)
        for column in df.columns
        if (days := get_excluded_days(version, column))
    )


def get_non_nullable_columns(table: Table, df: DataFrame) -> list[str]:
    """Return the columns to null-check on load: required columns and any tracking columns in ``df``."""
    return [*table.required, *(name for name in table.tracking if name in df.columns)]


def with_missing_fields(table: Table, df: DataFrame) -> DataFrame:
    """Add ``missing_fields``, a comma-separated list of the non-nullable columns that are null in each row."""
    null_check_exprs = (
        f"IF({quoted(name)} IS NULL, {sql_text(name)}, NULL)"
        for name in get_non_nullable_columns(table, df)
    )
    return df.withColumn(
        "missing_fields", F.concat_ws(",", *map(F.expr, null_check_exprs))
    )


def load(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    quarantine: bool = True,
    replace: bool = False,
) -> LoadCounts:
    """Append ``df`` to the table, or overwrite the table if ``replace`` is set.

    With ``quarantine``, rows with a null in a required column are routed to the rejects table, where
    ``missing_fields`` lists those columns. Without it, any such row fails the entire write. Rows for
    the table's excluded days are filtered out.
    """
    version = transaction.version(table)
    stored_table, df = version.table, df.filter(~is_excluded(version, df))
    stored_table.check(df.schema)
    if replace:
        transaction.truncate(table)
    if not quarantine:
        return LoadCounts(transaction.append(table, df), 0)

    annotated_df = with_missing_fields(
        stored_table,
        df.selectExpr(*(quoted(c) for c in stored_table.columns if c in df.columns)),
    )
    rejects_table = Table.holding(rejects_table_name(table), annotated_df.schema)
    if replace:
        transaction.truncate(transaction.widen(rejects_table).name)
    counts = transaction.append_sorted_out(
        table,
        rejects_table,
        annotated_df,
        ~all_not_null(get_non_nullable_columns(stored_table, df)),
    )
    if counts.rejected:
        log.warning(
            "%s: %d incomplete rows went to %s",
            table.name,
            counts.rejected,
            rejects_table.name,
        )
    return counts
