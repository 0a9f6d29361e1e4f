"""Commit graph traversal, used to determine which commits contribute rows to a version.

The graph is metadata: it grows with the number of commits, not with the rows they wrote.
``commit_graph`` collects a graph within the size limit to the driver and leaves a larger one in
Spark, where traversals use pointer doubling. Both return the same results at any depth. Edges to
unknown commits are ignored, and a parent chain stops before revisiting a commit.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tierlake.frames import create_local_df
from tierlake.functions.dates import timestamp_ntz_literal
from tierlake.scratch import materialize, materialized

# Maximum number of commits held on the driver, and of rows that a traversal builds there.
IN_MEMORY_LIMIT = 200_000

# Maximum number of commit IDs in an IN filter, which lets a log scan skip all other commits.
MAX_IN_LIST_COMMITS = 10_000

_CHAINS_SCHEMA = "head_id bigint, commit_id bigint, commit_no int"
_ANCESTORS_SCHEMA = "head_id bigint, commit_id bigint"
_LOOKUPS_SCHEMA = "commit_id bigint, hop int, line_id bigint, place int"

# Commit IDs (None for a missing ref), or a DataFrame with a ``head_id`` column.
Heads = Sequence[int | None] | DataFrame


def commit_graph(commits_df: DataFrame, limit: int = IN_MEMORY_LIMIT) -> CommitGraph:
    """Build the commit graph, in memory if it has at most ``limit`` commits."""
    rows = (
        commits_df.select("commit_id", "parent_id", "merged_id", "committed_at")
        .limit(limit + 1)
        .collect()
    )
    return (
        InMemoryGraph(commits_df, rows, limit)
        if len(rows) <= limit
        else CommitGraph(commits_df)
    )


class CommitGraph:
    """A commit graph traversed with Spark joins in O(log depth) iterations."""

    def __init__(self, commits_df: DataFrame):
        self.commits = commits_df
        self._spark = commits_df.sparkSession

    def chains(self, heads: Heads) -> DataFrame:
        """Return each head's parent chain, with ``commit_no`` starting at 1 for the oldest commit."""
        reachable_df = _find_reachable_nodes(
            self._links("parent_id"), self._known(heads)
        )
        commit_no = (
            F.max("steps").over(Window.partitionBy("head_id")) - F.col("steps") + 1
        )
        return reachable_df.select(
            "head_id", F.col("node").alias("commit_id"), commit_no.alias("commit_no")
        )

    def numbering(self, **heads: int | None) -> DataFrame:
        """Return one row per commit on any head's chain, with its number on each chain (null if absent)."""
        commit_no_cols = (
            F.max(F.when(F.col("head_id") == head, F.col("commit_no"))).alias(label)
            for label, head in heads.items()
        )
        return (
            self.chains(list(heads.values())).groupBy("commit_id").agg(*commit_no_cols)
        )

    def entries_on(self, entries_df: DataFrame, **heads: int | None) -> DataFrame:
        """Return the log entries of commits on any head's chain, joined with their ``numbering`` columns."""
        return entries_df.join(self.for_join(self.numbering(**heads)), "commit_id")

    def entries_apart(
        self, entries_df: DataFrame, left: int | None, right: int | None
    ) -> DataFrame:
        """Return the log entries written after the two chains diverged."""
        diverged_df = self.numbering(on_left=left, on_right=right).filter(
            "NOT on_left <=> on_right"
        )
        return entries_df.join(self.for_join(diverged_df), "commit_id", "left_semi")

    def ancestors(self, heads: Heads) -> DataFrame:
        """Return each head's ancestors via parent and merge edges, including the head itself."""
        visited_df = self._known(heads).select(
            "head_id", F.col("head_id").alias("node")
        )
        prev_count, row_count = 0, visited_df.count()
        while row_count > prev_count:
            for edges_df in (*self._strides, self._links("merged_id")):
                neighbors_df = visited_df.join(edges_df, "node").select(
                    "head_id", F.col("next").alias("node")
                )
                visited_df = materialize(visited_df.union(neighbors_df).distinct())
            prev_count = row_count
            row_count = visited_df.count()
        return visited_df.select("head_id", F.col("node").alias("commit_id"))

    def reachable(self, heads_df: DataFrame) -> DataFrame:
        """Return the distinct commits reachable from any head."""
        return self.ancestors(heads_df).select("commit_id").distinct()

    def merge_base(self, left: int | None, right: int | None) -> int | None:
        """Return the most recently committed common ancestor, breaking ties by highest commit ID."""
        ancestor_dfs = (
            self.ancestors([head]).select("commit_id") for head in (left, right)
        )
        common_df = self.commits.join(DataFrame.intersect(*ancestor_dfs), "commit_id")
        return common_df.agg(
            F.max(F.struct("committed_at", "commit_id")).commit_id
        ).first()[0]

    def nearest_common(
        self, left_heads: Sequence[int | None], right_heads: Sequence[int | None]
    ) -> list[int]:
        """Return the lowest common ancestors of two groups of commits, sorted by ID."""
        ancestor_dfs = (
            self.ancestors(heads).select("commit_id")
            for heads in (left_heads, right_heads)
        )
        common_df = self.commits.join(DataFrame.intersect(*ancestor_dfs), "commit_id")
        lca_df = common_df.select("commit_id").subtract(
            common_df.select(F.explode(F.array("parent_id", "merged_id")))
        )
        return sorted(commit_id for (commit_id,) in lca_df.collect())

    def circling(self, chains_df: DataFrame) -> DataFrame:
        """Return the ``head_id`` of each corrupt chain that ends in a cycle."""
        oldest_df = chains_df.filter("commit_no = 1").selectExpr(
            "head_id", "commit_id AS node"
        )
        return oldest_df.join(self._links("parent_id"), "node", "left_semi").select(
            "head_id"
        )

    def is_ancestor(self, commit_id: int | None, head: int | None) -> bool:
        return (
            not self.ancestors([head]).filter(F.col("commit_id") == commit_id).isEmpty()
        )

    def commit_at(self, head: int | None, as_of: datetime) -> int | None:
        """Return the commit closest to ``head`` on its parent chain that was made at or before ``as_of``."""
        eligible_df = self.commits.filter(
            F.col("committed_at") <= timestamp_ntz_literal(as_of)
        )
        return (
            self.chains([head])
            .join(eligible_df, "commit_id")
            .agg(F.max_by("commit_id", "commit_no"))
            .first()[0]
        )

    def lookups(self) -> DataFrame:
        """Build an index for looking up the rows written before each commit.

        The graph is decomposed into a few long, non-branching paths (``line_id``), along which a
        commit's position (``place``) increases. Hop 0 is the commit's own path and position. Hop 1
        is that path's fork point, hop 2 is the parent path's fork point, and so on. A commit's
        history is therefore a small number of path prefixes, regardless of graph depth.
        """
        positions_df = self._places()
        path_starts_df = positions_df.groupBy("line_id").agg(
            F.min_by("commit_id", "place").alias("node")
        )
        # Map each path to its parent path (``next``) and the position of the fork point on it.
        forks_df = materialize(
            path_starts_df.join(self._links("parent_id"), "node")
            .select(F.col("line_id").alias("node"), F.col("next").alias("commit_id"))
            .join(positions_df, "commit_id")
            .select("node", F.col("line_id").alias("next"), "place")
        )
        hops_df = _find_reachable_nodes(
            forks_df.drop("place"), forks_df.select(F.col("node").alias("head_id"))
        ).join(forks_df, "node")
        ancestor_paths_df = positions_df.select(
            "commit_id", F.col("line_id").alias("head_id")
        ).join(hops_df, "head_id")
        own_path_df = positions_df.select(
            "commit_id", F.lit(0).alias("hop"), "line_id", "place"
        )
        return own_path_df.union(
            ancestor_paths_df.select("commit_id", F.col("steps") + 1, "next", "place")
        )

    def for_join(self, per_commit_df: DataFrame) -> DataFrame:
        """Prepare a DataFrame with one row per commit for a join with log entries.

        The initial load may hold most entries, skewing the join key. When the graph is too large
        to broadcast, adaptive query execution is left to split the skewed partition.
        """
        return per_commit_df

    def _places(self) -> DataFrame:
        """Return each commit's path (``line_id``, the path's last commit) and position on it (``place``)."""
        sizes_df = self.commits.select(
            F.col("commit_id").alias("node"), F.lit(1.0).alias("size")
        )
        for edges_df in self._strides:
            propagated_df = sizes_df.join(edges_df, "node").select(
                F.col("next").alias("node"), "size"
            )
            sizes_df = materialize(
                sizes_df.union(propagated_df)
                .groupBy("node")
                .agg(F.sum("size").alias("size"))
            )
        # Heavy path decomposition: a path continues to the child with the most descendants. Ranks
        # must decrease along a path, which holds in any tree and breaks every cycle.
        ranks_df = sizes_df.select("node", F.struct("size", "node").alias("rank"))
        heavy_children_df = (
            self._links("parent_id")
            .join(ranks_df, "node")
            .groupBy("next")
            .agg(F.max("rank").alias("child"))
        )
        heavy_edges_df = materialize(
            heavy_children_df.join(ranks_df, F.col("next") == F.col("node"))
            .filter(F.col("child") < F.col("rank"))
            .select(F.col("child.node").alias("node"), "next")
        )
        tips_df = sizes_df.join(
            heavy_edges_df.select(F.col("next").alias("node")), "node", "left_anti"
        )
        return _find_reachable_nodes(
            heavy_edges_df, tips_df.select(F.col("node").alias("head_id"))
        ).select(
            F.col("node").alias("commit_id"),
            F.col("head_id").alias("line_id"),
            (-F.col("steps")).alias("place"),
        )

    def _known(self, heads: Heads) -> DataFrame:
        if not isinstance(heads, DataFrame):
            heads = create_local_df(
                self._spark, [(head,) for head in heads], "head_id bigint"
            )
        return heads.select("head_id").intersect(self.commits.select("commit_id"))

    def _links(self, column: str) -> DataFrame:
        edges_df = self.commits.select(
            F.col("commit_id").alias("node"), F.col(column).alias("next")
        )
        return edges_df.join(
            self.commits.select(F.col("commit_id").alias("next")), "next", "left_semi"
        ).select("node", "next")

    @cached_property
    def _strides(self) -> list[DataFrame]:
        """Binary lifting tables: edges to the 1st, 2nd, 4th, ... ancestor, up to the longest parent chain."""
        jump_tables = []
        edges_df = materialize(self._links("parent_id"))
        for _ in range(self.commits.count().bit_length()):
            if edges_df.isEmpty():
                break
            jump_tables.append(edges_df)
            edges_df = materialize(_build_two_hop_links(edges_df))
        return jump_tables


class InMemoryGraph(CommitGraph):
    """A commit graph traversed on the driver whenever the result is guaranteed to fit in ``limit`` rows."""

    def __init__(self, commits_df: DataFrame, rows: Sequence[Row], limit: int):
        super().__init__(commits_df)
        self._limit = limit
        self._time = {row.commit_id: row.committed_at for row in rows}
        self._parent = {
            row.commit_id: row.parent_id for row in rows if row.parent_id in self._time
        }
        self._merged = {
            row.commit_id: row.merged_id for row in rows if row.merged_id in self._time
        }

    def chains(self, heads: Heads) -> DataFrame:
        if (head_ids := self._few(heads)) is None:
            return super().chains(heads)
        rows = (
            (head, *numbered_commit)
            for head in head_ids
            for numbered_commit in self._numbers(head).items()
        )
        return self._frame(rows, _CHAINS_SCHEMA)

    def numbering(self, **heads: int | None) -> DataFrame:
        numbered_chains = [self._numbers(head) for head in heads.values()]
        rows = (
            (commit, *(chain.get(commit) for chain in numbered_chains))
            for commit in set().union(*numbered_chains)
        )
        return self._frame(
            rows, ", ".join(["commit_id bigint", *(f"{label} int" for label in heads)])
        )

    def entries_on(self, entries_df: DataFrame, **heads: int | None) -> DataFrame:
        commit_ids = {commit for head in heads.values() for commit in self._chain(head)}
        if len(commit_ids) <= MAX_IN_LIST_COMMITS:
            entries_df = _filter_by_commits(entries_df, commit_ids)
        return super().entries_on(entries_df, **heads)

    def entries_apart(
        self, entries_df: DataFrame, left: int | None, right: int | None
    ) -> DataFrame:
        commit_ids = {
            commit
            for commit, _ in self._numbers(left).items() ^ self._numbers(right).items()
        }
        if len(commit_ids) <= MAX_IN_LIST_COMMITS:
            return _filter_by_commits(entries_df, commit_ids)
        return super().entries_apart(entries_df, left, right)

    def ancestors(self, heads: Heads) -> DataFrame:
        if (head_ids := self._few(heads)) is None:
            return super().ancestors(heads)
        return self._frame(
            ((head, commit) for head in head_ids for commit in self._reach([head])),
            _ANCESTORS_SCHEMA,
        )

    def reachable(self, heads_df: DataFrame) -> DataFrame:
        head_ids = [row.head_id for row in self._known(heads_df).collect()]
        return self._frame(
            ((commit,) for commit in self._reach(head_ids)), "commit_id bigint"
        )

    def merge_base(self, left: int | None, right: int | None) -> int | None:
        common_ids = self._reach([left]) & self._reach([right])
        return max(
            common_ids, key=lambda commit: (self._time[commit], commit), default=None
        )

    def nearest_common(
        self, left_heads: Sequence[int | None], right_heads: Sequence[int | None]
    ) -> list[int]:
        common_ids = self._reach(left_heads) & self._reach(right_heads)
        return sorted(
            common_ids
            - {
                edges.get(commit)
                for commit in common_ids
                for edges in (self._parent, self._merged)
            }
        )

    def is_ancestor(self, commit_id: int | None, head: int | None) -> bool:
        return commit_id in self._reach([head])

    def commit_at(self, head: int | None, as_of: datetime) -> int | None:
        return next(
            (commit for commit in self._chain(head) if self._time[commit] <= as_of),
            None,
        )

    def lookups(self) -> DataFrame:
        depths = self._depths()
        positions, fork_points = {}, {}
        # Process the deepest commits first so that each path is as long as possible.
        for tip in sorted(depths, key=depths.get, reverse=True):
            if path := list(_walk(self._parent, tip, stop=positions)):
                positions.update((node, (tip, -step)) for step, node in enumerate(path))
                fork_points[tip] = self._parent.get(path[-1])
        parent_paths = {
            path: positions[fork][0]
            for path, fork in fork_points.items()
            if fork is not None
        }
        rows = []
        for commit, (path, position) in positions.items():
            hops = [
                positions[fork_points[path_id]]
                for path_id in _walk(parent_paths, path)
                if path_id in parent_paths
            ]
            rows += (
                (commit, hop, *location)
                for hop, location in enumerate([(path, position), *hops])
            )
            if len(rows) > self._limit:
                return super().lookups()
        return self._frame(rows, _LOOKUPS_SCHEMA)

    def for_join(self, per_commit_df: DataFrame) -> DataFrame:
        return F.broadcast(per_commit_df)

    def _few(self, heads: Heads) -> set[int] | None:
        """Return the head IDs as a set, or None if traversing from all of them could exceed the row limit."""
        max_heads = self._limit // max(1, len(self._time))
        if isinstance(heads, DataFrame):
            heads = [
                row.head_id
                for row in heads.select("head_id").limit(max_heads + 1).collect()
            ]
        return set(heads) if len(heads) <= max_heads else None

    def _depths(self) -> dict[int, int]:
        """Compute the length of each commit's parent chain, visiting every commit once."""
        depths = {}
        for commit in self._time:
            if unvisited := list(_walk(self._parent, commit, stop=depths)):
                base_depth = depths.get(self._parent.get(unvisited[-1]), 0)
                depths.update(
                    (node, base_depth + step)
                    for step, node in enumerate(reversed(unvisited), 1)
                )
        return depths

    def _chain(self, head: int | None) -> list[int]:
        return list(_walk(self._parent, head)) if head in self._time else []

    def _numbers(self, head: int | None) -> dict[int, int]:
        return {
            commit: commit_no
            for commit_no, commit in enumerate(reversed(self._chain(head)), 1)
        }

    def _reach(self, heads: Iterable[int | None]) -> set[int]:
        visited = set()
        stack = [head for head in heads if head in self._time]
        while stack:
            if (commit := stack.pop()) not in visited:
                visited.add(commit)
                stack += (
                    edges[commit]
                    for edges in (self._parent, self._merged)
                    if commit in edges
                )
        return visited

    def _frame(self, rows: Iterable[tuple], schema: str) -> DataFrame:
        return create_local_df(self._spark, rows, schema)


def _filter_by_commits(entries_df: DataFrame, commit_ids: Collection[int]) -> DataFrame:
    in_list = ", ".join(f"{commit}L" for commit in sorted(commit_ids))
    return entries_df.filter(f"commit_id IN ({in_list})" if commit_ids else "false")


def _walk(
    edges: Mapping[int, int], start: int, stop: Mapping[int, object] | tuple = ()
) -> Iterator[int]:
    """Yield ``start`` and its successors, ending before a node that is in ``stop`` or already visited."""
    visited, node = set(), start
    while node is not None and node not in visited and node not in stop:
        yield node
        visited.add(node)
        node = edges.get(node)


def _find_reachable_nodes(edges_df: DataFrame, heads_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``head_id``, with its shortest distance in ``steps``."""
    visited_df = heads_df.select(
        "head_id", F.col("head_id").alias("node"), F.lit(0).alias("steps")
    )
    prev_count, stride = visited_df.count(), 1
    # Release each iteration's intermediate data once the next is materialized; keep only the result.
    with ExitStack() as prev_stack:
        while True:
            with ExitStack() as current_stack:
                neighbors_df = visited_df.join(edges_df, "node").select(
                    "head_id", "next", F.col("steps") + stride
                )
                distances_df = (
                    visited_df.union(neighbors_df)
                    .groupBy("head_id", "node")
                    .agg(F.min("steps").alias("steps"))
                )
                visited_df = current_stack.enter_context(materialized(distances_df))
                row_count = visited_df.count()
                if row_count == prev_count:
                    return materialize(visited_df)
                prev_count, edges_df, stride = (
                    row_count,
                    current_stack.enter_context(
                        materialized(_build_two_hop_links(edges_df))
                    ),
                    stride * 2,
                )
                prev_stack.close()
                prev_stack.push(current_stack.pop_all())


def _build_two_hop_links(edges_df: DataFrame) -> DataFrame:
    """Self-join the edges to link each node to the node two hops away."""
    first_hop_df, second_hop_df = (
        edges_df.select("node", "next").toDF(*cols)
        for cols in (("node", "via"), ("via", "next"))
    )
    return first_hop_df.join(second_hop_df, "via").select("node", "next")
