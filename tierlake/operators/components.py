"""Connected components: group rows that are linked directly or transitively.

Edges are collapsed into stars with the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), whose iteration count grows only logarithmically
with the longest chain. After each iteration, every task also runs union-find on its local edges, which
shortens chains further with no extra shuffle. Edges that fit in one chunk need only this local step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators.skew import hash_salt, with_group_aggregates
from tierlake.scratch import materialize, materialized

# Limit on the number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_CHUNK = 2_000_000


def link_clusters(
    df: DataFrame,
    id_col: str,
    keys: Sequence[Column],
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Cluster the rows that share a non-null value of any of ``keys``.

    ``id_col`` must hold unique 64-bit integers. Returns it with ``cluster_id``, the smallest id in
    the cluster, and ``cluster_size``. Rows that share a value are linked only to the one with the
    smallest id, so a frequent value adds one edge per row rather than one per pair.
    """
    node = F.col("node")
    keyed_dfs = (
        df.select(F.col(id_col).alias("node"), key.alias("key")) for key in keys
    )
    edge_dfs = (
        _with_group_min(keyed_df.filter("key IS NOT NULL"), "key", "node")
        .filter(node != F.col("smallest"))
        .select("node", F.col("smallest").alias("parent"))
        for keyed_df in keyed_dfs
    )
    stars_df = collapse_to_stars(reduce(DataFrame.union, edge_dfs), edges_per_chunk)
    roots_df = stars_df.select(F.col("parent").alias("node"), "parent").distinct()
    members_df = with_group_aggregates(
        stars_df.union(roots_df), ["parent"], hash_salt(node), size=(F.sum, F.lit(1))
    )
    return (
        df.select(F.col(id_col).alias("node"))
        .join(members_df, "node", "left")
        .select(
            node.alias(id_col),
            F.coalesce("parent", "node").alias("cluster_id"),
            F.coalesce("size", F.lit(1).cast("bigint")).alias("cluster_size"),
        )
    )


def collapse_to_stars(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Collapse edges from ``node`` to a smaller ``parent`` into one edge from each node to its root."""
    # Release each iteration's output once the next is materialized; only the final result is retained.
    with ExitStack() as intermediates:
        while True:
            edges_df = intermediates.enter_context(materialized(edges_df))
            if edges_df.count() <= edges_per_chunk:
                return materialize(
                    _compute_local_components(edges_df.coalesce(1), edges_per_chunk)
                )
            with materialized(
                _compute_local_components(
                    edges_df.hint("rebalance", "parent"), edges_per_chunk
                )
            ) as stars_df:
                intermediates.close()
                if _is_star_forest(stars_df):
                    return materialize(stars_df)
                edges_df = _small_star(
                    intermediates.enter_context(materialized(_large_star(stars_df)))
                )


def _with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return with_group_aggregates(
        df, [group_col], hash_salt(F.col(value_col)), smallest=(F.min, F.col(value_col))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.union(edges_df.select("parent", "node")).toDF(
        "centre", "neighbour"
    )
    return (
        _with_group_min(bidirectional_df, "centre", "neighbour")
        .filter("neighbour > centre")
        .select(
            F.col("neighbour").alias("node"),
            F.least("centre", "smallest").alias("parent"),
        )
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_group_min(edges_df, "node", "parent")
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents and that every parent is a root."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_child")).union(
        edges_df.select("parent", F.lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count_if("is_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees_df.filter("parents > 0 AND edges > 1").isEmpty()


def _compute_local_components(edges_df: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Run union-find on each chunk of edges, replacing it with stars over the same nodes.

    The helpers are nested so that they are pickled by value and executors do not need this package.
    """

    def union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch.column(side).to_numpy() for side in (0, 1) for batch in chunk]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(indices, 2)
        root = np.arange(len(nodes))
        while not np.array_equal(a := root[left], b := root[right]):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
        is_child = root != np.arange(len(nodes))
        return pa.record_batch(
            [nodes[is_child], nodes[root[is_child]]], names=["node", "parent"]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_chunk:
                yield union_find(chunk)
                chunk, edge_count = [], 0
        if chunk:
            yield union_find(chunk)

    return edges_df.mapInArrow(process_partition, "node bigint, parent bigint")
