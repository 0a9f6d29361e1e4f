"""Versioned reads and commits for row-versioned tables."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.errors import (
    ConcurrentWriteError,
    ExpiredVersionError,
    CatalogConstraintError,
    UnknownRefError,
)
from tierlake.files import Folder
from tierlake.frames import create_local_df
from tierlake.functions.columns import named
from tierlake.functions.dates import timestamp_ntz_literal
from tierlake.history.graph import IN_MEMORY_LIMIT, CommitGraph, commit_graph
from tierlake.history.tables import COMMITS, EXPIRED, REFS, VersionedTable
from tierlake.operators.diff import describe_changes
from tierlake.operators.narrowing import KeyFilter
from tierlake.sources.landing import read_source, source_path
from tierlake.warehouse import MAIN, Lakehouse, Table
from tierlake.warehouse.catalog import BRANCH, TAG
from tierlake.warehouse.transaction import Transaction

# A branch name, tag name or commit id. None represents the empty version.
Version = str | int | None


def log_entry_row(table: VersionedTable) -> Column:
    """Return a log entry's value columns as a struct, or null for a delete."""
    fields = [named(name) for name in table.values] or [F.lit(True)]
    return F.when(~F.col("is_delete"), F.struct(*fields))


class History:
    """A commit graph with its refs and table change logs, loaded through ``read_table``.

    An unknown ref raises an error unless ``lenient`` is set, in which case it resolves to the empty version.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        lenient: bool = False,
        graph_limit: int = IN_MEMORY_LIMIT,
    ):
        self._read = read_table
        self._lenient = lenient
        self._graph_limit = graph_limit
        self._heads: dict[str, int | None] = {}
        self.commits = read_table(COMMITS)
        self.refs = read_table(REFS)

    @staticmethod
    def in_folder(spark: SparkSession, folder: str, lenient: bool = False) -> History:
        """Open a history from the tables in a landing folder."""
        return History(partial(read_source, spark, folder), lenient)

    @cached_property
    def graph(self) -> CommitGraph:
        return commit_graph(self.commits, self._graph_limit)

    def log(self, table: VersionedTable) -> DataFrame:
        """Return the change log of ``table`` across all commits."""
        return self._read(table.log)

    def resolve(self, *versions: Version) -> list[int | None]:
        """Resolve each version to its commit id."""
        uncached_refs = {
            version for version in versions if isinstance(version, str)
        } - set(self._heads)
        if uncached_refs:
            resolved_refs = dict(
                self.refs.filter(F.col("ref_name").isin(*uncached_refs))
                .select("ref_name", "commit_id")
                .collect()
            )
            unknown_refs = sorted(uncached_refs - set(resolved_refs))
            if unknown_refs and not self._lenient:
                raise UnknownRefError(
                    f"no branch or tag is called {', '.join(map(repr, unknown_refs))}"
                )
            self._heads.update(
                (name, resolved_refs.get(name)) for name in uncached_refs
            )
        return [
            self._heads[version] if isinstance(version, str) else version
            for version in versions
        ]

    def has_ref(self, name: str) -> bool:
        return not self.refs.filter(F.col("ref_name") == name).isEmpty()

    def chain(self, version: Version) -> DataFrame:
        """Return a version's commit chain, with ``commit_no`` starting at 1 for the oldest commit."""
        return self.graph.numbering(commit_no=self.resolve(version)[0])

    def log_along(self, table: VersionedTable, version: Version) -> DataFrame:
        """Return the log entries written by a version's commit chain, each with its ``commit_no``."""
        return self.graph.entries_on(
            self.log(table), commit_no=self._readable(version)[0]
        )

    def states(
        self,
        table: VersionedTable,
        diff_labels: tuple[str, str] | None = None,
        **versions: Version,
    ) -> DataFrame:
        """Return one row per key with a struct column per version, null where the key is absent.

        This takes one scan and one shuffle regardless of the number of versions. ``diff_labels``
        names two of the versions and prunes most keys that are guaranteed to match between them:
        a key can only differ if it was written after their commit chains diverged.
        """
        heads = dict(zip(versions, self._readable(*versions.values())))
        entries_df = self.log(table).select(
            "commit_id", table.key, log_entry_row(table).alias("_row")
        )
        if diff_labels:
            diverged_df = self.graph.entries_apart(
                entries_df, heads[diff_labels[0]], heads[diff_labels[1]]
            )
            entries_df = KeyFilter(diverged_df, [table.key]).apply(entries_df)
        latest_row_aggs = (F.max_by("_row", label).alias(label) for label in versions)
        return (
            self.graph.entries_on(entries_df, **heads)
            .groupBy(table.key)
            .agg(*latest_row_aggs)
        )

    def read(self, table: VersionedTable, version: Version) -> DataFrame:
        """Read a snapshot of the table at a branch, tag or commit."""
        snapshot_df = self.states(table, state=version).filter(
            F.col("state").isNotNull()
        )
        return snapshot_df.select(
            table.key, *(F.col("state")[name].alias(name) for name in table.values)
        )

    def read_at(
        self, table: VersionedTable, branch: Version, as_of: datetime
    ) -> DataFrame:
        """Read the table on a branch as of a timestamp, adding the resolved commit as ``as_of_commit_id``."""
        commit_id = self.graph.commit_at(self.resolve(branch)[0], as_of)
        return self.read(table, commit_id).withColumn(
            "as_of_commit_id", F.lit(commit_id).cast("bigint")
        )

    def diff(self, table: VersionedTable, old: Version, new: Version) -> DataFrame:
        """Return the keys inserted, deleted and updated between two versions, with old and new values."""
        return describe_changes(
            self.states(table, ("old", "new"), old=old, new=new),
            [table.key],
            table.values,
        )

    def _readable(self, *versions: Version) -> list[int | None]:
        """Resolve versions to commit ids before reading their rows."""
        return self.resolve(*versions)


class StoredHistory(History):
    """A writable history stored in a warehouse, pinned to the snapshot at which it was opened.

    A new commit's rows, graph entry and branch update become visible atomically in one warehouse
    transaction. Write methods return a history that includes the write.
    """

    def __init__(
        self, lake: Lakehouse, lenient: bool = False, graph_limit: int = IN_MEMORY_LIMIT
    ):
        self.lake = lake
        self._opened_at = lake.catalog.resolve(MAIN).commit_id
        super().__init__(
            lambda table: lake.read(table, self._opened_at), lenient, graph_limit
        )

    @classmethod
    def adopt(
        cls,
        lake: Lakehouse,
        folder: str,
        tables: Iterable[VersionedTable],
        lenient: bool = False,
    ) -> StoredHistory:
        """Attach a landing folder's history to the warehouse without copying or modifying its files."""
        location = Folder(lake.spark, folder).uri
        with lake.transaction(MAIN, f"Adopt the history in {location}") as transaction:
            for table in (
                COMMITS,
                REFS,
                *(versioned_table.log for versioned_table in tables),
            ):
                if table.name not in transaction.tables:
                    transaction.attach(table, [source_path(location, table)])
        return cls(lake, lenient)

    def commit(
        self,
        branch: str,
        changes: Mapping[VersionedTable, DataFrame],
        message: str,
        run_time: datetime,
        merged_id: int | None = None,
    ) -> StoredHistory:
        """Add one commit to ``branch``. Each DataFrame holds the key and its new ``row`` (null for a delete)."""
        (parent_id,) = self.resolve(branch)
        # Use a random id so the commit cannot pick up orphaned rows from a failed write.
        commit_id = secrets.randbits(62)
        commit_df = create_local_df(
            self.lake.spark,
            [(commit_id, parent_id, merged_id, run_time, self.lake.author, message)],
            COMMITS.schema,
        )
        # The merge base is chosen by timestamp, so a commit must be later than both of its parents.
        parents_df = self.commits.filter(F.col("commit_id").isin(parent_id, merged_id))
        min_commit_time = parents_df.agg(
            F.max("committed_at") + F.expr("INTERVAL 1 MICROSECOND")
        ).scalar()
        commit_df = commit_df.withColumn(
            "committed_at", F.greatest(timestamp_ntz_literal(run_time), min_commit_time)
        )

        def write_commit(transaction: Transaction) -> None:
            self._point(transaction, branch, BRANCH, commit_id)
            transaction.append(COMMITS, commit_df.coalesce(1))
            for table, changes_df in changes.items():
                value_cols = (F.col("row")[name].alias(name) for name in table.values)
                is_delete = F.col("row").isNull().alias("is_delete")
                commit_id_col = F.lit(commit_id).cast("bigint").alias("commit_id")
                transaction.append(
                    table.log,
                    changes_df.select(commit_id_col, table.key, is_delete, *value_cols),
                )

        return self.write(f"{branch}: {message}", write_commit)

    def create_ref(
        self, name: str, version: Version, ref_type: str = TAG
    ) -> StoredHistory:
        """Create a tag or branch at a version. This is a no-op if the ref already exists."""
        (commit_id,) = self._readable(version)
        if commit_id is None or self.has_ref(name):
            return self
        return self.write(
            f"Create {name}",
            lambda transaction: self._point(transaction, name, ref_type, commit_id),
        )

    def write(
        self, message: str, apply_changes: Callable[[Transaction], None]
    ) -> StoredHistory:
        """Run ``apply_changes`` in one transaction, failing if the tables changed since this history was opened."""
        with self.lake.transaction(MAIN, message) as transaction:
            if transaction.tables != self.lake.catalog.resolve(self._opened_at).tables:
                raise ConcurrentWriteError(
                    "the history has moved on since it was opened; open it again"
                )
            apply_changes(transaction)
        return StoredHistory(self.lake, self._lenient, self._graph_limit)

    def _readable(self, *versions: Version) -> list[int | None]:
        commit_ids = self.resolve(*versions)
        if self.lake.has_table(EXPIRED, self._opened_at):
            expired_commit = (
                self._read(EXPIRED).filter(F.col("commit_id").isin(commit_ids)).first()
            )
            if expired_commit:
                raise ExpiredVersionError(
                    f"commit {expired_commit.commit_id} has expired; its rows may be in the archive"
                )
        return commit_ids

    def _point(
        self, transaction: Transaction, name: str, ref_type: str, commit_id: int
    ) -> None:
        is_target_ref = F.col("ref_name") == name
        if not self.refs.filter(
            is_target_ref & (F.col("ref_type") != ref_type)
        ).isEmpty():
            raise CatalogConstraintError(f"{name} is no branch and cannot move")
        ref_df = create_local_df(
            self.lake.spark, [(name, ref_type, commit_id)], REFS.schema
        )
        transaction.replace(REFS, self.refs.filter(~is_target_ref).unionByName(ref_df))
