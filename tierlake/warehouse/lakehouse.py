"""Entry point for reading, writing and versioning the tables in a warehouse folder."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierlake.errors import CatalogConstraintError, UnknownRefError, UnknownTableError
from tierlake.files import Folder
from tierlake.functions.columns import named
from tierlake.scratch import create_scratch_dir
from tierlake.warehouse.catalog import BRANCH, MAIN, TAG, Catalog, Commit, TableVersion
from tierlake.warehouse.parts import PartStore, Period
from tierlake.warehouse.tables import Table
from tierlake.warehouse.transaction import Transaction

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "ecommerce"


class Lakehouse:
    """Manages the tables of one namespace under ``location`` across all branches.

    Any ``ref`` argument accepts a branch name, a tag name or a commit ID. The folder,
    the namespace and the ``main`` branch are created on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = DEFAULT_NAMESPACE,
        author: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.author = author
        self.root = Folder(spark, f"{location}/{namespace}")
        self.catalog = Catalog(self.root)
        self.store = PartStore(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty warehouse on shared storage that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def create_branch(self, name: str, from_ref: str | int = MAIN) -> bool:
        """Create a zero-copy branch. If the name already exists, do nothing and return False."""
        return self.catalog.create_ref(
            name, BRANCH, self.catalog.resolve(from_ref).commit_id
        )

    def create_tag(self, name: str, ref: str | int = MAIN) -> bool:
        """Create an immutable tag at ``ref``. If the name already exists, do nothing and return False."""
        return self.catalog.create_ref(name, TAG, self.catalog.resolve(ref).commit_id)

    def commit_at(self, ref: str | int, timestamp: datetime) -> int:
        """Return the commit ID of ``ref`` as of the UTC ``timestamp``."""
        for commit in self.catalog.log(ref):
            if commit.committed_at <= timestamp:
                return commit.commit_id
        raise UnknownRefError(f"{ref} has no commit as old as {timestamp}")

    def tables(self, ref: str | int = MAIN) -> list[str]:
        return sorted(self.catalog.resolve(ref).tables)

    def has_table(self, table: Table | str, ref: str | int = MAIN) -> bool:
        return _get_table_name(table) in self.catalog.resolve(ref).tables

    def version(self, table: Table | str, ref: str | int = MAIN) -> TableVersion:
        table_version = self.catalog.resolve(ref).tables.get(_get_table_name(table))
        if table_version is None:
            raise UnknownTableError(
                f"there is no table {self.namespace}.{_get_table_name(table)} on {ref}"
            )
        return table_version

    def marks(self, table: Table | str, ref: str | int = MAIN) -> Mapping[str, str]:
        """Return the table properties set by jobs, or an empty mapping if the table does not exist."""
        return self.version(table, ref).marks if self.has_table(table, ref) else {}

    def read(
        self,
        table: Table | str,
        ref: str | int = MAIN,
        where: str | None = None,
        columns: Sequence[str] | None = None,
        period: Period | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table at ``ref``, isolated from later commits.

        The SQL predicate ``where``, the ``period`` and the ``columns`` projection are pushed down to
        the scan to prune partitions, row groups and columns.
        """
        version = self.version(table, ref)
        df = self.store.read_parts(version.table, version.parts, period=period)
        df = df.filter(where) if where else df
        return df.select(*map(named, columns)) if columns else df

    def read_or_empty(self, table: Table, branch: str) -> DataFrame:
        """Read a lazily created table, returning an empty DataFrame if it or its branch does not exist yet."""
        exists = branch in self.catalog.refs() and self.has_table(table, branch)
        return self.read(table, branch) if exists else self.store.read_parts(table, ())

    @contextmanager
    def transaction(
        self, branch: str, message: str, merged_id: int | None = None
    ) -> Iterator[Transaction]:
        """Atomically commit all writes in the ``with`` block, or none if it raises.

        No commit is created if nothing changed, unless the transaction records a merge.
        """
        head = self.catalog.resolve(branch)
        if self.catalog.refs()[branch].ref_type != BRANCH:
            raise CatalogConstraintError(
                f"{branch} is a tag; fork a branch from it to write"
            )
        transaction = Transaction(self.store, head)
        yield transaction
        if transaction.tables != head.tables or merged_id is not None:
            commit = Commit(
                transaction.tables, message, self.author, head.commit_id, merged_id
            )
            log.info(
                "%s: commit %d: %s",
                branch,
                self.catalog.commit(branch, commit).commit_id,
                message,
            )

    def create_table(self, table: Table, branch: str = MAIN) -> Table:
        """Create an empty table if it does not exist, and return its stored definition."""
        with self.transaction(branch, f"Create {table.name}") as transaction:
            return transaction.version(table).table

    def append(self, table: Table | str, rows: DataFrame, branch: str = MAIN) -> int:
        """Append ``rows`` in a separate commit and return the number of rows written."""
        with self.transaction(
            branch, f"Append to {_get_table_name(table)}"
        ) as transaction:
            return transaction.append(table, rows)

    def replace(self, table: Table | str, rows: DataFrame, branch: str = MAIN) -> int:
        """Overwrite the table with ``rows`` in a separate commit and return the number of rows written."""
        with self.transaction(
            branch, f"Replace {_get_table_name(table)}"
        ) as transaction:
            return transaction.replace(table, rows)

    def rollback(self, branch: str, to_ref: str | int) -> None:
        """Restore all tables to an earlier version in a new commit, preserving history."""
        target_commit = self.catalog.resolve(to_ref)
        with self.transaction(branch, f"Roll back to {to_ref}") as transaction:
            transaction.tables = dict(target_commit.tables)


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name
