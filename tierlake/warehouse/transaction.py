"""Atomic multi-table transactions on a single branch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.errors import CatalogConstraintError, UnknownTableError
from tierlake.functions.columns import all_of, named, quoted
from tierlake.operators.narrowing import KeyFilter
from tierlake.scratch import materialized
from tierlake.session import run_concurrently
from tierlake.warehouse.catalog import Commit, Rewrite, Step, TableVersion
from tierlake.warehouse.parts import (
    CHANGE,
    DELETED,
    FILE,
    INSERTED,
    REPLACED,
    UPDATED,
    WHOLE,
    PartStore,
    get_partition_path,
)
from tierlake.warehouse.tables import Table


class LoadCounts(NamedTuple):
    loaded: int
    rejected: int


class Transaction:
    """Writes data files eagerly and stages the resulting table versions in ``tables`` for commit.

    Methods accept a table definition, which creates the table if needed, or the name of an
    existing table. An existing table keeps its layout, accepts new tracking columns, and
    rejects any other difference in columns or types.

    Deletes and updates rewrite only the affected files and record the changed rows in a separate
    change data directory. Incremental consumers read that instead of the rewritten files.
    Different tables may be written from different threads.
    """

    def __init__(self, store: PartStore, head: Commit):
        self._store, self._head = store, head
        self.tables: dict[str, TableVersion] = dict(head.tables)

    def version(self, table: Table | str) -> TableVersion:
        """Return the current table version, including this transaction's uncommitted changes."""
        if isinstance(table, Table):
            current = self.tables.setdefault(table.name, TableVersion(table))
            evolved_def = current.table.with_tracking(
                {name: table.schema[name].dataType for name in table.tracking}
            )
            evolved_def.check(table.schema)
            self._set(current, table=evolved_def)
            return self.tables[table.name]
        if table not in self.tables:
            raise UnknownTableError(f"there is no table {table!r} on this branch")
        return self.tables[table]

    def drop(self, name: str) -> None:
        """Drop a table from the branch; earlier commits retain it."""
        del self.tables[self.version(name).table.name]

    def read(self, table: Table | str, with_file: bool = False) -> DataFrame:
        """Read the table's files, including this transaction's writes. ``with_file`` adds the ``FILE`` column."""
        version = self.version(table)
        return self._store.read_parts(version.table, version.parts, with_file)

    def append(
        self, table: Table | str, rows: DataFrame, rebalance: bool = True
    ) -> int:
        """Append ``rows`` and return the number of rows written."""
        version = self.version(table)
        write_result = self._store.write(version.table, rows, rebalance)
        self.attach(version.table.name, write_result.folders)
        return write_result.rows

    def attach(self, table: Table | str, parts: Sequence[str]) -> None:
        """Register existing Parquet files or directories with the table without copying them."""
        version = self.version(table)
        new_version = replace(
            version, parts=tuple(dict.fromkeys([*version.parts, *parts]))
        )
        self._advance(
            version,
            new_version,
            *(Step(part, True) for part in new_version.parts_not_in(version)),
        )

    def detach(self, table: Table | str, parts: Collection[str]) -> None:
        """Remove parts from the table. Their files are retained for the versions that reference them."""
        version = self.version(table)
        removed_parts = set(parts)
        self._set(
            version,
            parts=tuple(part for part in version.parts if part not in removed_parts),
        )

    def truncate(self, table: Table | str) -> None:
        """Remove all rows, keeping the table's definition and ``marks``."""
        self._overwrite(table, self.version(table).parts)

    def replace(self, table: Table | str, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        self.truncate(table)
        return self.append(table, rows)

    def append_sorted_out(
        self,
        table: Table | str,
        quarantine_table: Table,
        rows: DataFrame,
        is_rejected: Column,
    ) -> LoadCounts:
        """Append ``rows`` in one pass: to ``quarantine_table`` where ``is_rejected`` is true, else to ``table``."""
        table_def = self.version(table).table
        quarantine_def = self.widen(quarantine_table)
        write_result = self._store.write_sorted_out(
            table_def, quarantine_def, rows, is_rejected
        )
        self.attach(
            table_def.name, [write_result.kept[WHOLE]] if write_result.kept else []
        )
        self.attach(
            quarantine_def.name,
            [write_result.rejected[WHOLE]] if write_result.rejected else [],
        )
        return LoadCounts(write_result.kept_rows, write_result.rejected_rows)

    def replace_partition(
        self, table: Table | str, rows: DataFrame, partition_spec: Mapping[str, object]
    ) -> int:
        """Overwrite one partition with the ``rows`` matching ``partition_spec``, emptying it if none match."""
        version = self.version(table)
        table_def = version.table
        if not partition_spec or set(partition_spec) != set(table_def.partition_by):
            raise CatalogConstraintError(
                f"{table_def.name} is partitioned by {list(table_def.partition_by)}"
            )
        partition_path = "/".join(
            f"{table_def.stored_name(c)}={partition_spec[c]}"
            for c in table_def.partition_by
        )
        self._overwrite(
            table_def.name,
            [
                part
                for part in version.parts
                if get_partition_path(part) == partition_path
            ],
        )
        partition_filter = all_of(
            named(column) == value for column, value in partition_spec.items()
        )
        return self.append(table_def.name, rows.filter(partition_filter))

    def delete(self, table: Table | str, condition: Column) -> int:
        """Delete the rows matching ``condition`` and return the number deleted."""
        deletes_df = (
            self.read(table, with_file=True)
            .filter(condition)
            .withColumn(CHANGE, F.lit(DELETED))
        )
        return self._rewrite(
            table, deletes_df, lambda rows, _: rows.filter(~condition.eqNullSafe(True))
        )

    def rows_near(
        self,
        table: Table | str,
        key_filter: KeyFilter,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Return the stored rows that pass ``key_filter``, each with its source ``FILE``.

        For files without a match, only the key columns are read. ``partition_filter`` limits the
        scan to partitions that may contain matches.
        """
        version = self.version(table)
        files = self._store.files_with(
            version,
            lambda rows: key_filter.apply(
                rows if partition_filter is None else rows.filter(partition_filter)
            ),
        )
        matching_parts, _ = self._store.split_off(version.parts, files)
        return key_filter.apply(
            self._store.read_parts(version.table, matching_parts, with_file=True)
        )

    def apply_changes(
        self, table: Table | str, pairs_df: DataFrame, by_key: bool = True
    ) -> int:
        """Replace each ``old`` row, stored in ``FILE``, with its ``new`` row and return the number of changed pairs.

        Both are structs of all table columns; ``old`` is null for an insert and ``new`` for a delete.
        Old rows are matched on the key if ``by_key`` is set and the table has one. Otherwise they are
        matched on all columns, and every duplicate of such a row must be listed.
        """
        table_def = self.version(table).table
        change_structs_sql = (
            f"struct(old AS row, IF(new IS NULL, '{DELETED}', '{REPLACED}') AS {CHANGE}, {FILE} AS {FILE}), "
            f"struct(new AS row, IF(old IS NULL, '{INSERTED}', '{UPDATED}') AS {CHANGE}, string(NULL) AS {FILE})"
        )
        changes_df = (
            pairs_df.filter("NOT old <=> new")
            .selectExpr(f"inline(array({change_structs_sql}))")
            .filter("row IS NOT NULL")
        )
        join_columns = table_def.key if by_key and table_def.key else table_def.columns
        join_key = F.struct(*map(named, join_columns))

        def get_unchanged_rows(rows: DataFrame, removed_df: DataFrame) -> DataFrame:
            return rows.join(
                removed_df.select(join_key.alias("_gone")),
                join_key == F.col("_gone"),
                "left_anti",
            )

        return self._rewrite(
            table,
            changes_df.select("row.*", CHANGE, FILE),
            get_unchanged_rows,
            join_columns,
        )

    def append_beside(
        self, table: Table | str, rows: DataFrame, update_existing: Callable[[], int]
    ) -> int:
        """Append ``rows`` while running ``update_existing`` on the existing rows, and return the combined count.

        This writes inserts only once. Applied as changes, they would be written as change data first
        and then copied into the table.
        """
        table_def = self.version(table).table
        inserts_df = _rebalance_by_partition(
            table_def,
            rows.select(to_row_struct(table_def, rows).alias("row")).select("row.*"),
        )
        write_result, changed_count = run_concurrently(
            rows.sparkSession,
            lambda: self._store.write(table_def, inserts_df, False),
            update_existing,
        )
        self.attach(table_def.name, write_result.folders)
        return write_result.rows + changed_count

    def upsert(
        self,
        table: Table | str,
        rows: DataFrame,
        deleted: Column | None = None,
        is_new: Column | None = None,
        build_partition_filter: Callable[[DataFrame], Column] | None = None,
        stamps: Collection[str] = (),
    ) -> int:
        """Upsert ``rows`` by their unique key, deleting the keys for which ``deleted`` is true.

        Return the number of keys changed. A row that differs from the stored one only in its audit
        columns (``stamps``) is ignored. Two optional hints narrow the lookup of existing rows:
        ``is_new`` flags rows whose key is not in the table, and ``build_partition_filter`` derives a
        partition pruning predicate from the rest. Rows flagged as new are appended directly, in which
        case ``rows`` is evaluated twice and must be deterministic.
        """
        version = self.version(table)
        table_def = version.table
        key = list(version.table.key)
        if not key:
            raise CatalogConstraintError(f"{table_def.name} has no key to upsert by")
        table_def.check(rows.schema, allow_extra=True)
        flags = {"_deleted": deleted, "_is_new": is_new}
        flagged_df = rows.withColumns(
            {
                name: F.lit(False) if flag is None else flag.eqNullSafe(True)
                for name, flag in flags.items()
            }
        )
        if not version.parts:
            initial_df = (
                flagged_df.filter("NOT _deleted")
                .select(to_row_struct(table_def, rows).alias("row"))
                .select("row.*")
            )
            return self.append(
                table_def.name,
                initial_df if table_def.partition_by else initial_df.hint("rebalance"),
            )

        def merge_updates() -> int:
            with materialized(flagged_df.filter("NOT _is_new")) as updates_df:
                existing_df = self.rows_near(
                    table,
                    KeyFilter(updates_df, key),
                    build_partition_filter and build_partition_filter(updates_df),
                )
                old_df = existing_df.select(
                    *map(named, key),
                    to_row_struct(table_def, existing_df).alias("old"),
                    FILE,
                )
                new_df = updates_df.select(
                    *map(named, key),
                    F.when(
                        ~F.col("_deleted"), to_row_struct(table_def, updates_df)
                    ).alias("new"),
                )
                unchanged_sql = " AND ".join(
                    f"old.{quoted(c)} <=> new.{quoted(c)}"
                    for c in table_def.columns
                    if c not in stamps
                )
                return self.apply_changes(
                    table,
                    new_df.join(old_df, key, "left").filter(f"NOT ({unchanged_sql})"),
                )

        if is_new is None:
            return merge_updates()
        return self.append_beside(
            table, flagged_df.filter("_is_new AND NOT _deleted"), merge_updates
        )

    def rearrange(
        self, table: Table | str, parts: Collection[str], rows: DataFrame
    ) -> None:
        """Rewrite the data in ``parts`` using the partitioning and sort order of ``rows``.

        The data is logically unchanged, so incremental consumers have nothing to read, and jobs that
        saved the table's digest to detect other writers do not treat this as a conflicting write.
        """
        old_version = self.version(table)
        self.detach(table, parts)
        self.append(table, rows, rebalance=False)
        new_version = self.version(table)
        marks = {
            name: new_version.digest if value == old_version.digest else value
            for name, value in new_version.marks.items()
        }
        self._advance(old_version, replace(new_version, marks=marks))

    def alter(self, name: str, transform: Callable[[Table], Table]) -> None:
        """Rename, drop or add columns, as in ``alter("t", lambda t: t.drop_column("c"))``."""
        version = self.version(name)
        self._set(version, table=transform(version.table))

    def widen(self, table: Table) -> Table:
        """Create ``table``, or evolve the existing table's schema by adding any missing columns."""
        table_def = self.tables.setdefault(table.name, TableVersion(table)).table
        for field in table.schema:
            if field.name not in table_def.columns:
                table_def = table_def.add_column(field.name, field.dataType)
        self._set(self.tables[table.name], table=table_def)
        return table_def

    def mark(self, table: Table | str, name: str, value: object) -> None:
        """Set a table property in ``marks``, which is versioned with the table across merges and rollbacks."""
        version = self.version(table)
        self._set(version, marks={**version.marks, name: str(value)})

    def _overwrite(self, table: Table | str, parts: Collection[str]) -> None:
        """Remove ``parts`` regardless of their contents and record the overwrite for later merges."""
        if parts:
            version = self.version(table)
            self._set(version, overwrite=version.digest)
            self.detach(table, parts)

    def _rewrite(
        self,
        table: Table | str,
        changes_df: DataFrame,
        get_unchanged_rows: Callable[[DataFrame, DataFrame], DataFrame],
        join_columns: Sequence[str] = (),
    ) -> int:
        """Write ``changes_df`` as change data, then rewrite the affected files with their unchanged and new rows.

        ``join_columns`` are the columns that ``get_unchanged_rows`` joins on, if any. For large files, only
        rows that may match are shuffled; the rest are written by the task that reads them.
        """
        old_version = self.version(table)
        table_def = old_version.table
        changes = self._store.write_changes(table_def, changes_df)
        if changes.count:
            changelog_df = self._store.read_changes(table_def, [changes.folder])
            is_preimage = F.col(CHANGE).isin(DELETED, REPLACED)
            affected_parts, unaffected_parts = self._store.split_off(
                old_version.parts, changes.files
            )
            new_df = changelog_df.filter(~is_preimage).drop(CHANGE, FILE)
            removed_df = changelog_df.filter(is_preimage)
            existing_df = self._store.read_parts(table_def, affected_parts)
            if not affected_parts:
                rows = _rebalance_by_partition(table_def, new_df)
            elif self._store.has_small_files(affected_parts):
                rows = _rebalance_by_partition(
                    table_def, new_df.union(get_unchanged_rows(existing_df, removed_df))
                )
            elif join_columns:
                key_filter = KeyFilter(removed_df, join_columns)
                rows = key_filter.others(existing_df).union(
                    _rebalance_by_partition(
                        table_def,
                        new_df.union(
                            get_unchanged_rows(
                                key_filter.apply(existing_df), removed_df
                            )
                        ),
                    )
                )
            else:
                rows = get_unchanged_rows(existing_df, removed_df).union(
                    _rebalance_by_partition(table_def, new_df)
                )
            write_result = self._store.write(table_def, rows, rebalance=False)
            self._advance(
                old_version,
                replace(old_version, parts=(*unaffected_parts, *write_result.folders)),
                Step(changes.folder, False),
            )
        return changes.count

    def _advance(
        self, old_version: TableVersion, new_version: TableVersion, *steps: Step
    ) -> None:
        """Stage ``new_version``. If files from the last commit were rewritten, record all steps since that commit."""
        head_version = self._head.tables.get(old_version.table.name)
        if (
            head_version
            and head_version.parts_not_in(new_version)
            and (prior_steps := old_version.steps_from(head_version)) is not None
        ):
            new_version = replace(
                new_version,
                rewrite=Rewrite(
                    head_version.digest, new_version.digest, prior_steps + steps
                ),
            )
        self._set(new_version)

    def _set(self, version: TableVersion, **fields) -> None:
        self.tables[version.table.name] = replace(version, **fields)


def _rebalance_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", *table.partition_by)


def to_row_struct(table: Table, rows: DataFrame) -> Column:
    """Build a struct of all table columns, using null for tracking columns missing from ``rows``."""
    missing_column_types = {
        name: table.schema[name].dataType.simpleString()
        for name in set(table.tracking) - set(rows.columns)
    }
    field_exprs = (
        (
            f"CAST(NULL AS {missing_column_types[c]}) AS {quoted(c)}"
            if c in missing_column_types
            else quoted(c)
        )
        for c in table.columns
    )
    return F.expr(f"struct({', '.join(field_exprs)})")
