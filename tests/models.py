"""Pure-Python reference models of the medallion layers and row history, used to verify the Spark jobs."""

import re
from collections import defaultdict

from tierlake.functions.text import WHITE_SPACE


def _get_latest_records(rows, num_columns, timestamp_index):
    def tiebreak_key(row):
        return [(value != value, 0 if value != value else value) for value in row]

    versions_by_key = defaultdict(list)
    for row in rows:
        if None not in row:
            versions_by_key[row[0]].append(row[:num_columns])
    for versions in versions_by_key.values():
        latest_timestamp = max(row[timestamp_index] for row in versions)
        yield min(
            (row for row in versions if row[timestamp_index] == latest_timestamp),
            key=tiebreak_key,
        )


def silver_orders(raw_rows):
    """Return the expected silver orders as (order ID, customer ID, order date, amount, status) tuples."""
    return [
        (*row[:4], row[4].lower().strip(WHITE_SPACE))
        for row in _get_latest_records(raw_rows, 6, 5)
        if row[3] > 0
    ]


def silver_customers(raw_rows):
    """Return the expected silver customers as (customer ID, name, email) tuples."""
    return [
        (*row[:2], row[2].lower())
        for row in _get_latest_records(raw_rows, 5, 3)
        if re.search(r"@[^\n]+\Z", row[2])
    ]


def _aggregate_amounts(groups):
    return [
        (*key, len(amounts), sum(amounts), sum(amounts) / len(amounts))
        for key, amounts in groups.items()
    ]


def order_analytics(orders):
    groups = defaultdict(list)
    for _, _, order_date, amount, status in silver_orders(orders):
        groups[
            order_date.year, order_date.month, (order_date.month + 2) // 3, status
        ].append(amount)
    return _aggregate_amounts(groups)


def customer_analytics(orders, customers):
    names_by_id = {key: name for key, name, _ in silver_customers(customers)}
    groups = defaultdict(list)
    for _, customer_id, _, amount, _ in silver_orders(orders):
        if customer_id in names_by_id:
            groups[customer_id, names_by_id[customer_id]].append(amount)
    return _aggregate_amounts(groups)


class HistoryModel:
    """Rebuilds table versions by replaying full commit chains. Rows are stored as strings so NaNs compare equal."""

    def __init__(self, commits, log):
        self.commits = {commit[0]: commit for commit in commits}
        self.log = log

    def chain(self, head):
        chain = []
        while head in self.commits and head not in chain:
            chain.append(head)
            head = self.commits[head][1]
        return chain

    def ancestors(self, head):
        visited = {head} & set(self.commits)
        while (
            frontier := {
                parent
                for commit in visited
                for parent in self.commits[commit][1:3]
                if parent in self.commits
            }
            - visited
        ):
            visited |= frontier
        return visited

    def base(self, left, right):
        common = self.ancestors(left) & self.ancestors(right)
        return max(
            common, key=lambda commit: (self.commits[commit][3], commit), default=None
        )

    def entries(self, commit_id):
        return {
            key: None if deleted else repr(tuple(values))
            for commit, key, deleted, *values in self.log
            if commit == commit_id
        }

    def state(self, head):
        state = {}
        for commit_id in reversed(self.chain(head)):
            state.update(self.entries(commit_id))
        return {key: row for key, row in state.items() if row is not None}

    def change_counts(self, commit_id):
        parent_state = self.state(self.commits[commit_id][1])
        change_types = [
            (
                3
                if row == parent_state.get(key)
                else 0 if key not in parent_state else 2 if row is None else 1
            )
            for key, row in self.entries(commit_id).items()
        ]
        return tuple(change_types.count(change_type) for change_type in range(4))
