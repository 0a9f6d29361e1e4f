"""Merge base resolution for three-way merges.

After a criss-cross merge, two branches have several lowest common ancestors. Each one lacks changes
that both sides have, so using it alone would silently lose a later revert of such a change. The
ancestors are therefore merged recursively into a *virtual* base first. A cell on which they conflict
stays unresolved, and then conflicts in the actual merge unless both sides agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.cells import RowVersion, merge_three_way


class CommitGraph(Protocol):
    """A graph of commits."""

    def nearest_common(
        self, left_ids: Sequence[int], right_ids: Sequence[int]
    ) -> list[int]:
        """Return the lowest common ancestors of two groups of commits."""


class Virtual(NamedTuple):
    """A virtual merge base: the uncommitted three-way merge of ``left`` and ``right`` against ``base``."""

    base: MergeBase
    left: MergeBase
    right: MergeBase


# A commit id, None for the empty version, or a virtual version.
MergeBase = int | None | Virtual


def find_merge_base(
    graph: CommitGraph, left_ids: Sequence[int | None], right_ids: Sequence[int | None]
) -> MergeBase:
    """Return the lowest common ancestor of two groups of commits, or a virtual base if there are several."""
    ancestors = graph.nearest_common(left_ids, right_ids)
    merge_base = ancestors[0] if ancestors else None
    for i, commit_id in enumerate(ancestors[1:], 1):
        merge_base = Virtual(
            find_merge_base(graph, ancestors[:i], [commit_id]), merge_base, commit_id
        )
    return merge_base


def iter_base_commits(base: MergeBase, label: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(label, commit_id)`` for each commit in ``base``, using the labels ``with_merge_base`` expects."""
    if isinstance(base, Virtual):
        for role, child in base._asdict().items():
            yield from iter_base_commits(child, f"{label}_{role}")
    else:
        yield label, base


def with_merge_base(
    aligned_df: DataFrame, base: MergeBase, label: str, columns: Sequence[str]
) -> tuple[DataFrame, RowVersion]:
    """Return the DataFrame with the row of ``base`` in column ``label``, and the ``RowVersion`` referencing it."""
    if not isinstance(base, Virtual):
        return aligned_df, RowVersion(label)
    versions = []
    for role, child in base._asdict().items():
        aligned_df, version = with_merge_base(
            aligned_df, child, f"{label}_{role}", columns
        )
        versions.append(version)
    merged = RowVersion(label, f"{label}_undecided")
    return (
        aligned_df.withColumns(
            dict(zip(merged, map(F.expr, merge_three_way(*versions, columns))))
        ),
        merged,
    )
