"""Tests for cell-level merges with virtual merge bases against a pure-Python recursive merge."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import awkward_data
from tests.models import HistoryModel
from tests.support import NAN, create_df, rows_of
from tierlake import Table
from tierlake import schemas as S
from tierlake.errors import MergeConflictError
from tierlake.history import CUSTOMERS, ORDERS
from tierlake.queries.history import review_merge_preview
from tierlake.warehouse.merging import merge

ORDER_TIME = datetime(2024, 1, 1)


class CellModel(HistoryModel):
    """Cell-level history model. Rows are tuples of strings, and unresolved conflicts are unique sentinel objects."""

    def entries(self, commit_id):
        return {
            key: None if deleted else to_reprs(values)
            for commit, key, deleted, *values in self.log
            if commit == commit_id
        }

    def nearest(self, left_heads, right_heads):
        common = set().union(*map(self.ancestors, left_heads)) & set().union(
            *map(self.ancestors, right_heads)
        )
        return sorted(
            commit
            for commit in common
            if not any(commit in self.ancestors(other) for other in common - {commit})
        )

    def base_state(self, left_heads, right_heads):
        merge_bases = self.nearest(left_heads, right_heads)
        state = self.state(merge_bases[0]) if merge_bases else {}
        for i, commit_id in enumerate(merge_bases[1:], 1):
            ancestor_state = self.base_state(merge_bases[:i], [commit_id])
            state, _ = merge_states(
                ancestor_state,
                state,
                self.state(commit_id),
                lambda source, target: object(),
            )
        return state


def to_reprs(values):
    return tuple(map(repr, values))


def merge_states(base, source, target, resolve_conflict):
    """Run a three-way merge and return the merged rows and the (key, column) of each conflict."""
    conflicts = []

    def merge_value(location, base_value, theirs, ours):
        if ours == base_value or theirs in (base_value, ours):
            return theirs if ours == base_value else ours
        conflicts.append(location)
        return resolve_conflict(theirs, ours)

    merged = {}
    for key in {*base, *source, *target}:
        rows = [state.get(key) for state in (base, source, target)]
        if all(isinstance(row, tuple) for row in rows):
            merged[key] = tuple(
                merge_value((key, column), *cells)
                for column, cells in enumerate(zip(*rows))
            )
        else:
            merged[key] = merge_value((key, None), *rows)
    return {key: row for key, row in merged.items() if row is not None}, conflicts


def read_state(history, version):
    return {
        key: to_reprs(values)
        for key, *values in history.read(ORDERS, version).collect()
    }


def write(folder, commit_parents, log, **heads):
    commits = [
        (i, *parents, ORDER_TIME + timedelta(i), None, None)
        for i, parents in enumerate(commit_parents)
    ]
    awkward_data.write_history(
        folder,
        commits,
        [(name, "BRANCH", head) for name, head in heads.items()],
        log,
        [],
    )
    return CellModel(commits, log)


def write_criss_cross_history(folder, seed, num_branches):
    """Write a history in which branches repeatedly merge each other's earlier heads, creating multiple merge bases."""
    rng = random.Random(seed)
    commit_parents = [(None, None), *[(0, None)] * num_branches]
    for level in range(3):
        commit_parents += [
            (
                1 + level * num_branches + n,
                1 + level * num_branches + (n + 1) % num_branches,
            )
            for n in range(num_branches)
        ]
    initial_rows = {f"O{i}": ["C1", ORDER_TIME, 1.5, "ok"] for i in range(150)}
    replacements = [
        ["C2", None],
        [datetime(2024, 2, 2), None],
        [NAN, 2.0],
        ["", "late"],
    ]
    log = [(0, key, False, *row) for key, row in initial_rows.items()]
    for commit_id in range(1, len(commit_parents)):
        for key in rng.sample(sorted(initial_rows), 40):
            row = [
                rng.choice(choices) if rng.random() < 0.3 else value
                for value, choices in zip(initial_rows[key], replacements)
            ]
            log.append((commit_id, key, rng.random() < 0.1, *row))
    heads = len(commit_parents) - 1, len(commit_parents) - 2
    return write(folder, commit_parents, log, dev=heads[0], main=heads[1]), heads


def test_warehouse_cell_level_merge_is_opt_in(spark, lake):
    table = Table.declare(
        "items", {"id": S.STRING, "size": S.INT, "colour": S.STRING}, key=["id"]
    )
    lake.append(table, create_df(spark, [("a", 1, "red"), ("b", 1, "red")], table))
    lake.create_branch("dev")
    lake.replace(table, create_df(spark, [("a", 2, "red")], table), "dev")
    lake.replace(table, create_df(spark, [("a", 1, "blue"), ("b", 1, "red")], table))
    with pytest.raises(MergeConflictError):
        merge(lake, "dev")
    assert merge(lake, "dev", by_cell=True) == (True, 0) and rows_of(
        lake.read(table)
    ) == [("a", 2, "blue")]
