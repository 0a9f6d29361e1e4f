"""Track the source versions that each derived table was built from.

Lineage metadata is committed atomically with the table, so a later run can determine exactly which
rows have changed since, even after a crash or a rollback.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.catalog import TableVersion
from tierlake.warehouse.changes import RowDelta, get_deltas_between, read_deltas
from tierlake.warehouse.transaction import Transaction


@dataclass(frozen=True)
class PinnedSource:
    """A source table pinned to its branch's head commit at the start of a job."""

    lake: Lakehouse
    name: str
    commit_id: int

    @property
    def version(self) -> TableVersion:
        return self.lake.version(self.name, self.commit_id)

    def read(self) -> DataFrame:
        return self.lake.store.read(self.version)


class PendingChanges(NamedTuple):
    """Changes to a source since a derived table last read it. ``is_first`` is true on the initial load."""

    source: PinnedSource
    moves: list[RowDelta]
    is_first: bool

    @property
    def is_empty(self) -> bool:
        return not (self.is_first or self.moves)

    @property
    def only_gained(self) -> bool:
        return all(delta.sign > 0 for delta in self.moves)

    def rows(self) -> tuple[DataFrame, DataFrame]:
        """Return the source's removed rows and added rows. A row that was added and then removed appears in both."""
        return tuple(
            read_deltas(self.source.lake, self.source.version.table, self.moves, sign)
            for sign in (-1, 1)
        )


def pin_source(lake: Lakehouse, table: Table, branch: str) -> PinnedSource:
    """Pin ``table`` to the current head of ``branch``."""
    return PinnedSource(lake, table.name, lake.catalog.resolve(branch).commit_id)


def record_sources(
    transaction: Transaction,
    table: Table,
    sources: Iterable[PinnedSource],
    marks: Mapping[str, str] | None = None,
) -> None:
    """Record the commit IDs of ``sources`` in the metadata of ``table``, along with any additional ``marks``."""
    source_commits = {
        _source_metadata_key(source): source.commit_id for source in sources
    }
    for name, value in {**source_commits, **(marks or {})}.items():
        transaction.mark(table, name, value)


def get_pending_changes(
    lake: Lakehouse, table: Table, branch: str, source: PinnedSource
) -> PendingChanges:
    """Return the changes in ``source`` that have not yet been applied to ``table``."""
    last_commit_id = lake.marks(table, branch).get(_source_metadata_key(source))
    deltas = get_deltas_between(
        lake,
        source.version.table,
        last_commit_id and int(last_commit_id),
        source.commit_id,
    )
    return PendingChanges(source, deltas, is_first=last_commit_id is None)


def _source_metadata_key(source: PinnedSource) -> str:
    return f"built_from:{source.name}"
