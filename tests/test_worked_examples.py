"""Test the report queries against hand-computed results for a small synthetic shop dataset."""

from datetime import date, datetime

import pytest

from tests import awkward_data
from tests.support import assert_rows_equal, write_source
from tierlake.history import versions
from tierlake.history.graph import commit_graph
from tierlake.queries.index import all_queries
from tierlake.sources import landing

QUERIES = all_queries()


def on(month, day=1):
    return datetime(2024, month, day)


def version(commit_id, order_id, amount, customer="C1"):
    return commit_id, order_id, amount is None, customer, on(1), amount, "ok"


def customer_version(commit_id, customer_id, name):
    return commit_id, customer_id, name is None, name, "e@x.test", on(1), True


# Main has commits 1, 2 and 3. Dev (5) and a deleted branch (8) fork from commit 1. Write 99 was never committed.
COMMITS = [
    (1, None, 1, "ann"),
    (2, 1, 2, "bo"),
    (3, 2, 4, None),
    (5, 1, 3, "cy"),
    (8, 1, 3, "cy"),
]
REFS = [("main", "BRANCH", 3), ("dev", "BRANCH", 5), ("v2", "TAG", 1), ("v3", "TAG", 2)]
ORDER_LOG = [
    *(version(1, "A", 1.0), version(1, "B", 2.0), version(1, "C", 3.0)),
    *(version(2, "A", 1.0), version(2, "B", -1.0), version(2, "C", None)),
    *(version(3, "B", 4.0), version(3, "C", 3.0)),
    *(version(5, "A", 1.0, customer=None), version(5, "D", 0.0)),
    *(version(8, "E", 1.0), version(99, "F", 1.0)),
]
CUSTOMER_LOG = [
    *(
        customer_version(1, "K", "Ada"),
        customer_version(2, "K", "Ada"),
        customer_version(3, "K", "Ada B"),
    ),
    *(
        customer_version(2, "L", "Lin"),
        customer_version(3, "L", None),
        customer_version(99, "M", "Mo"),
    ),
]

SOURCES = {
    landing.ORDER_FEED: [
        ("O1", "C1", on(1), 10.0, "Completed ", on(1), date(2024, 1, 2)),
        ("O1", "C1", on(1), 20.0, " completed", on(8), date(2024, 8, 2)),
        ("O2", "C1", on(2), 5.0, "pending", on(2), date(2024, 2, 2)),
        ("O3", "C2", on(4), 7.0, "completed", on(4), date(2024, 4, 2)),
        ("O4", "C9", on(4), 1.0, "pending", on(4), date(2024, 4, 2)),
        ("O5", "C1", on(4), 0.0, "pending", on(4), date(2024, 4, 2)),
        (None, "C1", on(4), 9.0, "pending", on(4), date(2024, 4, 2)),
    ],
    landing.CUSTOMER_FEED: [
        ("C1", "Ada", "a@X.test", on(1), True, date(2024, 1, 1)),
        ("C2", "Bo", "no address", on(1), True, date(2024, 1, 1)),
        ("C3", "Cy", "c@x.test", on(1), False, date(2024, 1, 1)),
    ],
    landing.ORDER_CSV_LINES: [
        ("o.csv", 1, "total_amount,order_id,order_date"),
        ("o.csv", 2, "1.5,7,2024-01-01T00:00:00"),
        ("o.csv", 3, '$2,"8",'),
        ("o.csv", 4, "too,few"),
    ],
    landing.CUSTOMER_CSV_LINES: [
        ("c.csv", 1, "flag,number"),
        ("c.csv", 2, "TRUE,1"),
        ("c.csv", 3, "false,2.5"),
    ],
    landing.USER_UPLOADS: [
        (1, "u", "7", "a@x.test", "30", "2024-01-01 00:00:00"),
        (2, "u", "007", "b@x.test", "old", ""),
        (3, "v", " ", "a@x.test", None, "yesterday"),
        (4, "v", "9", "c@x.test", "200", None),
    ],
    landing.STORED_USERS: [],
}

EXPECTED_HISTORY_RESULTS = {
    "row_blame": [
        ("A", 1, "ann", on(1), 1),
        ("B", 3, None, on(4), 3),
        ("C", 3, None, on(4), 2),
    ],
    "customer_row_history": [
        ("K", 1, 3, on(1), on(4), "Ada", "e@x.test", on(1), True),
        ("K", 3, None, on(4), None, "Ada B", "e@x.test", on(1), True),
        ("L", 2, 3, on(2), on(4), "Lin", "e@x.test", on(1), True),
    ],
    "quality_by_commit": [(1, 1, 3, 0, False), (2, 2, 2, 1, True), (3, 3, 3, 0, False)],
    "branch_ahead_behind": [("main", 3, 0, 0, 0, 0), ("dev", 1, 1, 2, 2, 5)],
    "unreachable_version_data": [(8, True, 1, 0), (99, False, 1, 1)],
    "branch_review_metrics": [(2024, 1, "ok", 3, 3, 8.0, 6.0)],
    "merge_quality_audit": [
        ("row_count", 3, 4, True),
        ("null_customer_id", 0, 1, False),
        ("null_total_amount", 0, 0, True),
        ("bad_amount", 0, 1, False),
    ],
}

EXPECTED_RESULTS = {
    **EXPECTED_HISTORY_RESULTS,
    "layer_reconciliation": [
        (date(2024, 1, 1), "superseded", 1),
        (date(2024, 2, 1), "in_gold", 1),
        (date(2024, 4, 1), "no_customer", 2),
        (date(2024, 4, 1), "bad_amount", 1),
        (date(2024, 4, 1), "missing_field", 1),
        (date(2024, 8, 1), "in_gold", 1),
    ],
    "gold_join_leftovers": [
        ("C2", "customer_rejected", 1, 7.0),
        ("C3", "no_orders", 0, 0.0),
        ("C9", "customer_unknown", 1, 1.0),
    ],
    "gold_email_domain_analytics": [("x.test", 2, 1, 2, 25.0)],
    "gold_quarterly_completion": [
        (2024, 1, 2, 1, 1, 20.0, 0.5),
        (2024, 2, 2, 2, 1, 7.0, 0.5),
    ],
    "gold_restatements": [
        (2024, 1, "completed", 1, 10.0, 1, 20.0),
        (2024, 2, "pending", 1, 5.0, 1, 5.0),
        (2024, 4, "completed", 1, 7.0, 1, 7.0),
        (2024, 4, "pending", 1, 1.0, 1, 1.0),
    ],
    "csv_type_inference": [
        ("orders", "o.csv", 1, "total_amount", "string", 2),
        ("orders", "o.csv", 2, "order_id", "bigint", 2),
        ("orders", "o.csv", 3, "order_date", "timestamp", 1),
        ("customers", "c.csv", 1, "flag", "boolean", 2),
        ("customers", "c.csv", 2, "number", "double", 2),
    ],
    "csv_schema_check": [
        ("o.csv", "order_id", 2, 0, True),
        ("o.csv", "order_date", 3, 0, True),
        ("o.csv", "total_amount", 1, 1, False),
        *(
            ("o.csv", missing_column, None, None, False)
            for missing_column in ("customer_id", "status", "created_at")
        ),
    ],
}

OTHER_HISTORY_QUERIES = sorted(
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(".history") and name not in EXPECTED_HISTORY_RESULTS
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("shop")
    for table, rows in SOURCES.items():
        write_source(landing_dir, table, rows)
    commits = [
        (commit_id, parent, None, on(month), author, None)
        for commit_id, parent, month, author in COMMITS
    ]
    awkward_data.write_history(landing_dir, commits, REFS, ORDER_LOG, CUSTOMER_LOG)
    return str(landing_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, shop, name):
    assert_rows_equal(QUERIES[name](spark, shop), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", [*EXPECTED_HISTORY_RESULTS, *OTHER_HISTORY_QUERIES])
def test_join_based_graph_traversal_returns_same_result(spark, shop, monkeypatch, name):
    expected = (
        EXPECTED_HISTORY_RESULTS.get(name) or QUERIES[name](spark, shop).collect()
    )
    monkeypatch.setattr(
        versions, "commit_graph", lambda commits, limit: commit_graph(commits, 0)
    )
    assert_rows_equal(QUERIES[name](spark, shop), expected)
