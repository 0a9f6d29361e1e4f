"""Test built-in queries against their DuckDB reference SQL on real, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_executed_plan
from tierlake.queries.index import all_queries

QUERIES = all_queries()

# These queries have no single correct result. Other tests cover their bounds and side effects.
WITHOUT_SQL = {
    "approx_amount_quantiles",
    "approx_distinct_counts",
    "approx_frequent_customers",
    "branch_cell_conflicts",
    "branch_promotion",
    "development_sample",
    "merge_all_open_branches",
    "review_merge_preview",
    "sample_customers_export",
    "sample_orders_export",
    "silver_lookup_costs",
}
WITH_SQL = sorted(set(QUERIES) - WITHOUT_SQL)


def get_reference_sql(name):
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


def compare(spark, name, tables, folder):
    result_df = QUERIES[name](spark, folder)
    if name in WITHOUT_SQL:
        assert result_df.count() == {
            "branch_promotion": 4,
            "silver_lookup_costs": 10,
        }.get(name, 0)
    else:
        assert_matches_sql(result_df, get_reference_sql(name), folder)
    if tables == "shop":
        assert not any(
            node in get_executed_plan(result_df)
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_folder, empty_folder):
    """Run the selected cases four at a time, since each is a sequence of small jobs that leaves most cores idle."""
    data_dirs = {
        "shop": str(data_root / "sf0.001"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, spark, name, tables, data_dirs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_handles_empty_input(comparisons, name, tables):
    comparisons[name, tables].result()
