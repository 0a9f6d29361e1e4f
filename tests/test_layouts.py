"""Test that clustered and bucketed tables return the same rows while scanning or shuffling less data."""

from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import get_parquet_mtimes, create_df, get_executed_plan, rows_of
from tierlake import Table
from tierlake import schemas as S
from tierlake.errors import CatalogConstraintError
from tierlake.operators.curves import with_hilbert_index
from tierlake.plans import gold
from tierlake.queries import RUN_TIME, layouts
from tierlake.warehouse.bucketing import get_or_create_bucketed_tables
from tierlake.warehouse.clustering import cluster, lookup_costs
from tierlake.warehouse.merging import diff

COLUMNS = {"id": S.STRING, "customer": S.STRING, "day": S.INT, "amount": S.DOUBLE}
SALES = Table.declare("sales", COLUMNS, key=["id"], optional=["customer", "amount"])
PEOPLE = Table.declare(
    "people", {"customer": S.STRING, "name": S.STRING}, key=["customer"]
)
LOOKUP_FILTERS = {
    "customer": "customer = 'C77'",
    "day": "day BETWEEN 200 AND 206",
    "amount": "amount > 1e8",
    "id": "id IN (md5('7'), md5('8000'))",
}


def sales(spark, num_rows=40_000):
    """Generate skewed sales with independent columns: one customer has a third of the rows, and amounts span nine orders of magnitude."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "md5(string(id)) AS id",
        "IF(id % 3 = 0, 'HOT', 'C' || pmod(hash(id, 1), 3000)) AS customer",
        "pmod(hash(id, 2), 365) AS day",
        "pow(10, pmod(hash(id, 3), 8100) / 1000) AS amount",
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    axis_names = [f"x{axis}" for axis in range(axes)]
    cells_df = create_df(
        spark,
        list(product(range(1 << bits), repeat=axes)),
        ", ".join(f"{name} int" for name in axis_names),
    )
    ordered_cells = (
        with_hilbert_index(cells_df, list(map(F.col, axis_names)), bits, "place")
        .orderBy("place")
        .collect()
    )
    assert [cell.place for cell in ordered_cells] == list(range(1 << axes * bits))
    assert all(
        sum(abs(a[name] - b[name]) for name in axis_names) == 1
        for a, b in pairwise(ordered_cells)
    )


def aggregate_customer_sales(sales_df, customers_df):
    return (
        sales_df.groupBy("customer")
        .agg(F.count("*"), F.max("amount"))
        .join(customers_df, "customer", "full")
    )


def test_bucketed_gold_customer_metrics_avoid_shuffle(spark, lake, data_root):
    assert "Exchange" not in get_executed_plan(
        layouts.gold_customer_bucketed(spark, str(data_root / "sf0.001"))
    )
    with pytest.raises(CatalogConstraintError):
        gold.bucketed_rows(lake, gold.EMAIL_DOMAINS, 4, RUN_TIME)


def test_clustering_enables_data_skipping_for_order_lookups(spark, data_root):
    costs = layouts.silver_lookup_costs(spark, str(data_root / "sf0.01")).collect()
    before, after = (
        {row.lookup: row for row in costs if row.clustered == is_clustered}
        for is_clustered in (False, True)
    )
    assert all(
        after[name].matching_rows == before[name].matching_rows
        for name in layouts.LOOKUPS
    )
    assert after.pop("all").read_share == 1 and after["order"].read_share < 0.05
    assert all(
        row.read_share < 0.3 < before[name].read_share for name, row in after.items()
    )
