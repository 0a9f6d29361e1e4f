"""Merge branches and diff table versions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierlake.errors import MergeConflictError, CatalogConstraintError
from tierlake.operators.bases import (
    MergeBase,
    Virtual,
    iter_base_commits,
    find_merge_base,
    with_merge_base,
)
from tierlake.operators.cells import conflicting_cells, incoming_changes
from tierlake.operators.diff import Side, align_versions, describe_changes, keyless_diff
from tierlake.operators.narrowing import KeyFilter
from tierlake.scratch import materialized
from tierlake.warehouse.catalog import MAIN, Commit, TableVersion
from tierlake.warehouse.changes import read_unshared_files
from tierlake.warehouse.keyless_merging import merge_keyless, was_overwritten
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.loading import delete_excluded, merge_table_properties
from tierlake.warehouse.schema_merging import MergedDefinition, merge_definitions
from tierlake.warehouse.tables import Table
from tierlake.warehouse.transaction import Transaction

# A table's state at a merge base: a version, None if it does not exist there, or a virtual merge of these.
Ancestor = TableVersion | None | Virtual


class MergeResult(NamedTuple):
    """``merged`` is False if the target was already up to date. ``conflicts`` counts those resolved by ``prefer``."""

    merged: bool
    conflicts: int


def merge(
    lake: Lakehouse,
    source: str | int,
    target: str = MAIN,
    prefer: Side | None = None,
    audit: Callable[[Transaction], None] | None = None,
    by_cell: bool = False,
) -> MergeResult:
    """Merge ``source`` into ``target`` as a single commit with both parents.

    A table changed on only one side is merged without reading data. Schema changes from both sides
    are applied. A keyed table changed on both sides is merged row by row, or cell by cell with
    ``by_cell``, which combines updates to different columns of a row. A keyless table receives both
    sides' appends and deletes, unless either side overwrote it. Anything else is a conflict and fails
    the merge unless ``prefer`` is set. Multiple nearest common ancestors are first merged into a virtual
    base. ``audit`` receives the merged tables before ``target`` is updated and can raise to abort the merge.
    """
    source_commit = lake.catalog.resolve(source)
    base = _find_merge_base(lake, source_commit.commit_id, target)
    if base == source_commit.commit_id:
        return MergeResult(False, 0)
    base_table_names = (
        name
        for _, commit_id in iter_base_commits(base, "base")
        for name in lake.tables(commit_id)
    )
    with lake.transaction(
        target, f"Merge {source}", merged_id=source_commit.commit_id
    ) as transaction:
        merger = _TableMerger(lake, transaction, prefer, by_cell)
        for name in sorted({*base_table_names, *source_commit.tables}):
            merger.take_in(
                name,
                _get_table_at_base(lake, base, name),
                source_commit.tables.get(name),
            )
        if merger.conflicts and prefer is None:
            raise MergeConflictError(
                f"{source} conflicts with {target}: {'; '.join(merger.conflicts)}"
            )
        if audit:
            audit(transaction)
    return MergeResult(True, sum(merger.conflicts.values()))


def list_conflicts(
    lake: Lakehouse,
    table_name: str,
    source: str | int,
    target: str | int = MAIN,
    by_cell: bool = False,
) -> DataFrame:
    """List the conflicts that merging ``source`` into ``target`` would cause in a keyed table, without writing.

    Returns one row per conflict with the key, the ``column_name`` (``*`` for a whole row), and the
    ``base_value``, ``source_value`` and ``target_value`` as strings. Columns use their post-merge names.
    """
    source_version = lake.version(table_name, source)
    target_version = lake.version(table_name, target)
    if not target_version.table.key:
        raise CatalogConstraintError(
            f"{table_name} has no key, so its rows cannot conflict"
        )
    base = _get_table_at_base(lake, _find_merge_base(lake, source, target), table_name)
    table = _merge_table_definition(
        _resolve_base_version(lake, base, source_version, target_version),
        source_version,
        target_version,
    ).table
    incoming_df = _get_incoming_changes(
        lake, base, replace(source_version, table=table), target_version, by_cell
    )
    return conflicting_cells(incoming_df, table.key, table.values)


def diff(
    lake: Lakehouse, table_name: str, old_ref: str | int, new_ref: str | int
) -> DataFrame:
    """Return the changes between two versions of a table, using its schema at ``new_ref``.

    For a keyed table, these are inserts, updates and deletes. For a keyless table, they are the
    rows whose occurrence count changed.
    """
    new_version = lake.version(table_name, new_ref)
    table = new_version.table
    old_version = replace(lake.version(table_name, old_ref), table=table)
    if not table.key:
        return keyless_diff(lake.store.read(old_version), lake.store.read(new_version))
    version_dfs = dict(
        zip(("old", "new"), read_unshared_files(lake, old_version, new_version))
    )
    return describe_changes(
        align_versions(table.key, table.values, **version_dfs), table.key, table.values
    )


@dataclass
class _TableMerger:
    """Merges tables into a transaction. ``conflicts`` maps each description to its conflict count."""

    lake: Lakehouse
    transaction: Transaction
    prefer: Side | None
    by_cell: bool
    conflicts: dict[str, int] = field(default_factory=dict)

    def take_in(
        self, table_name: str, base: Ancestor, source: TableVersion | None
    ) -> None:
        target = self.transaction.tables.get(table_name)
        if source in (base, target):
            return
        if target != base:
            if source and target and self._combine(base, source, target):
                return
            self.conflicts[f"{table_name} cannot be combined"] = 1
            if self.prefer != "source":
                return
        if source is None:
            self.transaction.drop(table_name)
        else:
            self.transaction.tables[table_name] = source

    def _combine(
        self, base: Ancestor, source: TableVersion, target: TableVersion
    ) -> bool:
        """Merge two diverged table versions. Return False if they or their ancestors cannot be merged."""
        try:
            base_version = _resolve_base_version(self.lake, base, source, target)
            table, schema_conflicts = _merge_table_definition(
                base_version, source, target, self.prefer
            )
        except MergeConflictError:
            return False
        self.conflicts |= {
            f"in {table.name}, {conflict}": 1 for conflict in schema_conflicts
        }
        self.transaction.tables[table.name] = replace(
            target,
            table=table,
            marks=merge_table_properties(base_version, source, target),
        )
        if self.prefer or not schema_conflicts:
            if table.key:
                self._merge_rows(base, replace(source, table=table), target)
            else:
                merge_keyless(
                    self.lake,
                    self.transaction,
                    base_version,
                    replace(source, table=table),
                )
            delete_excluded(self.transaction, table.name, source, target)
        return True

    def _merge_rows(
        self, base: Ancestor, source: TableVersion, target: TableVersion
    ) -> None:
        table = source.table
        with materialized(
            _get_incoming_changes(
                self.lake, base, source, target, self.by_cell, self.prefer
            )
        ) as incoming_df:
            if conflict_count := incoming_df.agg(F.sum(F.size("conflicts"))).first()[0]:
                self.conflicts[f"{table.name} has {conflict_count} conflicts"] = (
                    conflict_count
                )
            if self.prefer or not conflict_count:
                changes_df = incoming_df.select(*table.key, "merged.*")
                self.transaction.upsert(
                    table.name, changes_df, deleted=F.col("_present").isNull()
                )


def _find_merge_base(
    lake: Lakehouse, source: str | int, target: str | int
) -> MergeBase:
    return find_merge_base(
        lake.catalog,
        *([lake.catalog.resolve(ref).commit_id] for ref in (source, target)),
    )


def _get_table_at_base(lake: Lakehouse, base: MergeBase, table_name: str) -> Ancestor:
    """Return a table's state at a merge base. The result is virtual only if multiple ancestors changed it."""
    if not isinstance(base, Virtual):
        return lake.catalog.resolve(base).tables.get(table_name)
    ancestor, left, right = (
        _get_table_at_base(lake, node, table_name) for node in base
    )
    if right in (ancestor, left):
        return left
    return right if left == ancestor else Virtual(ancestor, left, right)


def _resolve_base_version(
    lake: Lakehouse, base: Ancestor, source: TableVersion, target: TableVersion
) -> TableVersion:
    """Resolve the merge base's schema and properties and, for a keyless table, its rows.

    If both sides created the table, the base has only their common columns. A virtual base omits
    columns on which its ancestors conflict. In both cases, all other columns are treated as added.
    """
    if base is None:
        return TableVersion(
            _filter_columns(
                source.table, lambda column: column.name in target.table.columns
            )
        )
    if not isinstance(base, Virtual):
        return base
    if base.left is None or base.right is None:
        raise MergeConflictError(
            f"one merge base dropped {source.table.name} and another changed it"
        )
    left, right = (
        _resolve_base_version(lake, side, source, target)
        for side in (base.left, base.right)
    )
    ancestor = _resolve_base_version(lake, base.base, left, right)
    table, target_preferred_table = (
        _merge_table_definition(ancestor, left, right, side).table
        for side in ("source", "target")
    )
    initial_version = replace(
        right, table=table, marks=merge_table_properties(ancestor, left, right)
    )
    temp_transaction = Transaction(
        lake.store, Commit({table.name: initial_version}, "Virtual base")
    )
    if not table.key:
        merge_keyless(lake, temp_transaction, ancestor, replace(left, table=table))
        delete_excluded(temp_transaction, table.name, left, right)
    conflict_free_table = replace(
        _filter_columns(
            table, lambda column: column in target_preferred_table.schema.fields
        ),
        files=table.files,
    )
    return replace(temp_transaction.version(table.name), table=conflict_free_table)


def _filter_columns(table: Table, predicate: Callable[[StructField], bool]) -> Table:
    return Table(table.name, StructType(list(filter(predicate, table.schema))))


def _merge_table_definition(
    base: TableVersion,
    source: TableVersion,
    target: TableVersion,
    prefer: Side | None = None,
) -> MergedDefinition:
    """Merge the table definitions. Raise for unrelated tables or a keyless table that either side overwrote."""
    merged = merge_definitions(base.table, source.table, target.table, prefer)
    if not merged or (
        not merged.table.key
        and any(was_overwritten(base, version) for version in (source, target))
    ):
        raise MergeConflictError(f"{source.table.name} cannot be combined")
    return merged


def _get_incoming_changes(
    lake: Lakehouse,
    base: Ancestor,
    source: TableVersion,
    target: TableVersion,
    by_cell: bool,
    prefer: Side | None = None,
) -> DataFrame:
    """Compute a keyed table's ``incoming_changes`` in one shuffle, regardless of the number of base ancestors."""
    table = source.table
    ancestors = {
        label: version or TableVersion(table)
        for label, version in iter_base_commits(base, "base")
    }
    # Only keys in files that the source added or removed since an ancestor can have incoming changes.
    unshared_dfs = [
        df
        for version in ancestors.values()
        for df in read_unshared_files(lake, version, source)
    ]
    key_filter = KeyFilter(reduce(DataFrame.union, unshared_dfs), table.key)
    versions = {**ancestors, "source": source, "target": target}
    version_dfs = {
        label: key_filter.apply(lake.store.read_parts(table, version.parts))
        for label, version in versions.items()
    }
    if not isinstance(base, Virtual):
        version_dfs["base"], version_dfs["source"] = unshared_dfs
    aligned_df = align_versions(table.key, table.values, **version_dfs)
    cell_columns = aligned_df.schema["source"].dataType.fieldNames() if by_cell else ()
    states_df, alternate_base = with_merge_base(aligned_df, base, "base", cell_columns)
    return incoming_changes(states_df, by_cell, prefer, alternate_base)
