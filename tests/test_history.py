"""Test row-level history against a reference model that replays full commit chains."""

import random
from functools import partial

import pytest

from tests import awkward_data
from tests.models import HistoryModel
from tests.support import assert_rows_equal, get_parquet_mtimes, rows_of
from tierlake.errors import UnknownRefError
from tierlake.history import CUSTOMERS, ORDERS, History, audit
from tierlake.sources.landing import read_source

VERSIONED_TABLES = [ORDERS, CUSTOMERS]


def read_state(history, version, table=ORDERS):
    return {
        key: repr(tuple(values))
        for key, *values in history.read(table, version).collect()
    }


def make_random_history(spark, folder, seed, size=40, corrupted=True, **options):
    commits, refs, order_log, customer_log = awkward_data.history(
        random.Random(seed), size, corrupted
    )
    awkward_data.write_history(folder, commits, refs, order_log, customer_log)
    history = History(partial(read_source, spark, str(folder)), **options)
    return (
        history,
        HistoryModel(commits, order_log),
        {name: commit_id for name, _, commit_id in refs},
    )


def assert_diff_matches(history, model, refs, old_ref, new_ref):
    before = model.state(refs[old_ref])
    after = model.state(refs[new_ref])
    changed_keys = [
        (key,) for key in {*before, *after} if before.get(key) != after.get(key)
    ]
    assert_rows_equal(
        history.diff(ORDERS, old_ref, new_ref).select("order_id"), changed_keys
    )


def test_unknown_ref_raises_unless_lenient(spark, awkward_folder):
    with pytest.raises(UnknownRefError):
        History.in_folder(spark, awkward_folder).read(ORDERS, "typo")
    assert (
        History.in_folder(spark, awkward_folder, lenient=True)
        .read(ORDERS, "typo")
        .isEmpty()
    )


def read_amounts(history, version):
    return dict(
        history.read(ORDERS, version).select("order_id", "total_amount").collect()
    )
