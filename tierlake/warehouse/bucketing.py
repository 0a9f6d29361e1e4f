"""Co-bucketed table snapshots for shuffle-free joins and aggregations on the bucket key.

The full shuffle happens once, when the first snapshot is written. Later snapshots are built incrementally
from the previous one: unchanged rows are copied within their buckets, and only changed rows are shuffled.
Snapshots are regular bucketed tables in the session catalog. Their files are stored in the warehouse, so
other sessions can reuse them.

Each bucket is read by one task, so an account with 10% of all rows would cause a straggler. Such *hot*
keys are stored outside the buckets, in unbucketed files that many tasks read in parallel.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import named, quoted, sql_text
from tierlake.operators.narrowing import KeyFilter
from tierlake.operators.sketches import find_heavy_hitters
from tierlake.scratch import materialize, materialized
from tierlake.warehouse.catalog import Commit, TableVersion
from tierlake.warehouse.changes import get_deltas_between, read_deltas
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.tables import Table

# Minimum fraction of rows for a key to be detected as hot. This bounds the number of hot keys.
_MIN_HOT_KEY_FRACTION = 1e-4

# Maximum number of commits to search for a previous snapshot.
_MAX_LOOKBACK_COMMITS = 200

# Each incremental refresh can add a file to every bucket, so rebuild fully after this many in a row.
MAX_INCREMENTAL_REFRESHES = 15


@dataclass(frozen=True)
class BucketedTables:
    """Each table's bucketed rows (``buckets``) and hot-key rows (``heavy``). All tables share the same hot keys."""

    buckets: Sequence[DataFrame]
    heavy: Sequence[DataFrame]

    def per_key(self, transform: Callable[..., DataFrame]) -> DataFrame:
        """Apply ``transform`` to the tables. It must never combine rows with different keys.

        Hot keys are computed separately and materialized first, so the returned plan has no exchange.
        """
        # The hint keeps Spark from broadcasting a side that it estimates to be small.
        bucketed_result_df = transform(*(df.hint("merge") for df in self.buckets))
        return bucketed_result_df.unionByName(materialize(transform(*self.heavy)))


def get_or_create_bucketed_tables(
    lake: Lakehouse,
    tables: Sequence[Table | str],
    ref: str | int,
    key: str,
    num_buckets: int,
    max_refreshes: int = MAX_INCREMENTAL_REFRESHES,
) -> BucketedTables:
    """Return ``tables`` at ``ref``, bucketed and sorted by ``key``, writing a snapshot if these versions have none.

    A key is hot if its rows alone would fill a bucket in any of the tables; null is always hot. Hot keys are
    detected again for each version. ``max_refreshes`` affects performance only, never the result.
    """
    head = lake.catalog.resolve(ref)
    cache = _BucketedTableCache(
        lake,
        [lake.version(table, head.commit_id).table for table in tables],
        key,
        num_buckets,
    )
    snapshot = next(
        filter(
            None,
            map(
                cache.find,
                islice(lake.catalog.log(head.commit_id), _MAX_LOOKBACK_COMMITS),
            ),
        ),
        None,
    )
    if not snapshot or snapshot.commit_id != head.commit_id:
        snapshot = cache.write(
            head, snapshot if snapshot and snapshot.carries < max_refreshes else None
        )
    return BucketedTables(*zip(*map(cache.open, cache.tables, snapshot.names)))


class _BucketedSnapshot(NamedTuple):
    """The bucketed table ``names`` for a commit, and their count of consecutive incremental refreshes (``carries``)."""

    commit_id: int
    names: list[str]
    carries: int


@dataclass(frozen=True)
class _BucketedTableCache:
    """Stored snapshots of a set of tables, with their current schemas, for one bucket key and bucket count."""

    lake: Lakehouse
    tables: Sequence[Table]
    key: str
    buckets: int

    def find(self, commit: Commit) -> _BucketedSnapshot | None:
        index, root = self._index(commit), self.lake.root
        return (
            _BucketedSnapshot(commit.commit_id, **json.loads(root.read_text(index)))
            if root.exists(index)
            else None
        )

    def open(self, table: Table, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the bucketed rows and the hot-key rows of a table's snapshot."""
        spark = self.lake.spark
        folder = self._folder(name)
        schema = self.lake.store.read_parts(table, ()).schema
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(self.key)}) SORTED BY ({quoted(self.key)}) INTO {self.buckets} BUCKETS "
            f"LOCATION {sql_text(f'{folder}/buckets')}"
        )
        return spark.table(name), spark.read.schema(schema).parquet(f"{folder}/heavy")

    def write(
        self, head: Commit, previous: _BucketedSnapshot | None
    ) -> _BucketedSnapshot:
        """Write a snapshot of the tables at ``head``, incrementally from ``previous`` if given."""
        names = [f"{table.name}_buckets_{uuid.uuid4().hex}" for table in self.tables]
        source_dfs = [self.lake.read(table, head.commit_id) for table in self.tables]
        with materialized(self._heavy_keys(source_dfs)) as hot_keys_df:
            for i, (table, source_df) in enumerate(zip(self.tables, source_dfs)):
                bucketed_df, unbucketed_df = None, source_df
                if previous:
                    change_filter = self._changed(
                        table, previous.commit_id, head.commit_id
                    )
                    bucketed_df, previous_hot_df = map(
                        change_filter.others, self.open(table, previous.names[i])
                    )
                    unbucketed_df = change_filter.apply(source_df).union(
                        previous_hot_df
                    )
                self._store(
                    names[i], hot_keys_df, source_df, bucketed_df, unbucketed_df
                )
        # Write the index last, so that an interrupted job never exposes a partial snapshot.
        metadata = {"names": names, "carries": previous.carries + 1 if previous else 0}
        self.lake.root.create_text(self._index(head), json.dumps(metadata))
        return self.find(head)

    def _heavy_keys(self, source_dfs: Sequence[DataFrame]) -> DataFrame:
        min_fraction = max(1 / self.buckets, _MIN_HOT_KEY_FRACTION)
        keys_df = reduce(
            DataFrame.union,
            (find_heavy_hitters(df, self.key, min_fraction) for df in source_dfs),
        )
        return (
            keys_df.filter("estimated_rows > 1")
            .select(named(self.key), F.lit(True).alias("_is_heavy"))
            .distinct()
        )

    def _changed(self, table: Table, old_id: int, new_id: int) -> KeyFilter:
        """Return a filter matching every row added or removed between two commits. Unmatched rows are unchanged."""
        deltas = get_deltas_between(self.lake, table, old_id, new_id)
        removed_df, added_df = (
            read_deltas(self.lake, table, deltas, sign) for sign in (-1, 1)
        )
        return KeyFilter(removed_df.union(added_df), table.key or table.columns)

    def _store(
        self,
        name: str,
        hot_keys_df: DataFrame,
        source_df: DataFrame,
        bucketed_df: DataFrame | None,
        unbucketed_df: DataFrame,
    ) -> None:
        """Write one table. ``source_df`` has all rows; ``bucketed_df`` is the subset read from single-bucket files."""

        def filter_by_skew(df: DataFrame, is_hot: bool) -> DataFrame:
            flagged_df = df.join(F.broadcast(hot_keys_df), self.key, "left")
            condition = (
                F.col("_is_heavy").isNotNull() | named(self.key).isNull()
            ) == is_hot
            return flagged_df.filter(condition).select(*map(named, source_df.columns))

        filter_by_skew(source_df, True).write.parquet(f"{self._folder(name)}/heavy")
        # Repartition to match the bucketing, so each task writes exactly one file.
        shuffled_df = filter_by_skew(unbucketed_df, False).repartition(
            self.buckets, named(self.key)
        )
        writer = (
            shuffled_df
            if bucketed_df is None
            else shuffled_df.union(filter_by_skew(bucketed_df, False))
        ).write
        location = f"{self._folder(name)}/buckets"
        writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(
            name, "parquet", path=location
        )

    def _index(self, commit: Commit) -> str:
        fingerprints = (
            (t.schema.json(), commit.tables.get(t.name, TableVersion(t)).digest)
            for t in self.tables
        )
        cache_key = json.dumps(
            [self.lake.root.uri, self.key, self.buckets, *fingerprints]
        )
        return f"_buckets/copies-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}.json"

    def _folder(self, name: str) -> str:
        return self.lake.root.path(f"_buckets/{name}")
