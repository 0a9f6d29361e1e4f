"""Branching workflows on the order feed: isolated writes, merges and schema evolution."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.errors import MergeConflictError
from tierlake.functions.dates import month_start
from tierlake.functions.numbers import is_positive
from tierlake.sources.landing import ORDER_FEED, read_source
from tierlake.warehouse import MAIN, Lakehouse, Table
from tierlake.warehouse.compaction import compact
from tierlake.warehouse.merging import merge

log = logging.getLogger(__name__)

# When the branches are created, main contains the deliveries before this date.
FORKED_ON = date(2024, 7, 1)

_TABLE = "orders"

# Schema changes, keyed by commit message.
_NEW_AMOUNT_AND_TIME = {
    "Rename total_amount to amount": lambda table: table.rename_column(
        "total_amount", "amount"
    ),
    "Drop created_at": lambda table: table.drop_column("created_at"),
    "Add a new created_at": lambda table: table.add_column("created_at", S.TIMESTAMP),
}
_NEW_DAY = {"Add delivered_on": lambda table: table.add_column(S.DELIVERED_ON, S.DATE)}


def branch_isolated_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts for three diverged branches of the same table.

    ``dev`` appends all later deliveries, ``staging`` deletes the orders without a positive
    amount, and ``main`` appends one more month.
    """
    feed_df = read_source(spark, data_dir, ORDER_FEED)
    lake = _create_lake_with_orders(
        spark, feed_df.filter(_delivered_between(before=FORKED_ON))
    )
    for branch in ("dev", "staging"):
        lake.create_branch(branch)
    lake.append(_TABLE, feed_df.filter(_delivered_between(FORKED_ON)), "dev")
    with lake.transaction(
        "staging", "Delete orders without a positive amount"
    ) as transaction:
        transaction.delete(_TABLE, ~is_positive(F.col("total_amount")).eqNullSafe(True))
    lake.append(
        _TABLE, feed_df.filter(_delivered_between(FORKED_ON, date(2024, 8, 1))), MAIN
    )
    lake.create_branch("dev")
    branch_dfs = (
        lake.read(_TABLE, name).withColumn("branch", F.lit(name))
        for name in (MAIN, "dev", "staging")
    )
    month = month_start(F.col(S.DELIVERED_ON)).alias("delivery_month")
    return _count_orders_by(reduce(DataFrame.union, branch_dfs), F.col("branch"), month)


def bronze_append_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts after merging two branches that both appended to a keyless table.

    Both branches load September independently, so its rows appear twice. The second merge is a no-op.
    """
    feed_df = read_source(spark, data_dir, ORDER_FEED)
    lake = _create_lake_with_orders(
        spark, feed_df.filter(_delivered_between(before=FORKED_ON))
    )
    lake.create_branch("dev")
    lake.append(
        _TABLE, feed_df.filter(_delivered_between(FORKED_ON, date(2024, 10, 1))), "dev"
    )
    lake.append(_TABLE, feed_df.filter(_delivered_between(date(2024, 9, 1))), MAIN)
    for _ in range(2):
        merge(lake, "dev", MAIN)
    return _count_orders_by(lake.read(_TABLE), F.col(S.DELIVERED_ON))


def bronze_cleanup_merge(
    spark: SparkSession, data_dir: str, split_on: date = date(2024, 10, 1)
) -> DataFrame:
    """Return a keyless table after merging two branches that both deleted and appended rows.

    ``dev`` deletes the orders without a positive amount and appends the deliveries before ``split_on``.
    ``main`` deletes cancelled orders, appends the remaining deliveries and is compacted. Pre-fork rows
    deleted on either branch are removed, and neither delete affects the other branch's new rows.
    """
    feed_df = read_source(spark, data_dir, ORDER_FEED)
    lake = _create_lake_with_orders(
        spark, feed_df.filter(_delivered_between(before=FORKED_ON))
    )
    lake.create_branch("dev")
    filters_by_branch = {
        "dev": (
            ~is_positive(F.col("total_amount")).eqNullSafe(True),
            _delivered_between(FORKED_ON, split_on),
        ),
        MAIN: (F.col("status") == "cancelled", _delivered_between(split_on)),
    }
    for branch, (delete_filter, append_filter) in filters_by_branch.items():
        with lake.transaction(branch, "Clean up and load") as transaction:
            transaction.delete(_TABLE, delete_filter)
            transaction.append(_TABLE, feed_df.filter(append_filter))
    compact(lake, _TABLE)
    merge(lake, "dev", MAIN)
    return lake.read(_TABLE)


def orders_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a branch's table after renaming, dropping and adding columns, then appending later rows.

    Existing files are not rewritten, and reusing a dropped column's name does not restore its values.
    """
    feed_df = read_source(spark, data_dir, ORDER_FEED)
    lake = _create_lake_with_orders(
        spark, feed_df.filter(_delivered_between(before=FORKED_ON)).drop(S.DELIVERED_ON)
    )
    lake.create_branch("dev")
    _apply_schema_changes(lake, "dev", _NEW_AMOUNT_AND_TIME | _NEW_DAY)
    lake.append(
        _TABLE,
        feed_df.filter(_delivered_between(FORKED_ON)).withColumnRenamed(
            "total_amount", "amount"
        ),
        "dev",
    )
    return lake.read(_TABLE, "dev")


def branch_schema_merge(
    spark: SparkSession, data_dir: str, split_on: date = date(2024, 10, 1)
) -> DataFrame:
    """Return the table on main after merging two branches with independent schema changes and appends.

    ``dev`` appends the deliveries before ``split_on``, and ``main`` appends the rest. A third branch
    renames the amount column differently, so its merge fails with a conflict.
    """
    feed_df = read_source(spark, data_dir, ORDER_FEED)
    lake = _create_lake_with_orders(
        spark, feed_df.filter(_delivered_between(before=FORKED_ON)).drop(S.DELIVERED_ON)
    )
    for branch in ("dev", "trial"):
        lake.create_branch(branch)
    _apply_schema_changes(lake, "dev", _NEW_AMOUNT_AND_TIME)
    dev_orders_df = feed_df.filter(_delivered_between(FORKED_ON, split_on)).drop(
        S.DELIVERED_ON
    )
    lake.append(
        _TABLE, dev_orders_df.withColumnRenamed("total_amount", "amount"), "dev"
    )
    _apply_schema_changes(
        lake,
        MAIN,
        {
            "Rename status": lambda table: table.rename_column(
                "status", "order_status"
            ),
            **_NEW_DAY,
        },
    )
    lake.append(
        _TABLE,
        feed_df.filter(_delivered_between(split_on)).withColumnRenamed(
            "status", "order_status"
        ),
    )
    _apply_schema_changes(
        lake,
        "trial",
        {
            "Rename total_amount to price": lambda table: table.rename_column(
                "total_amount", "price"
            )
        },
    )
    for branch in ("dev", "trial"):
        try:
            merge(lake, branch, MAIN)
        except MergeConflictError as error:
            log.error("%s", error)
    return lake.read(_TABLE)


def _apply_schema_changes(
    lake: Lakehouse, branch: str, changes: Mapping[str, Callable[[Table], Table]]
) -> None:
    for message, change in changes.items():
        with lake.transaction(branch, message) as transaction:
            transaction.alter(_TABLE, change)


def _delivered_between(since: date | None = None, before: date | None = None) -> Column:
    delivery_date = F.col(S.DELIVERED_ON)
    return (F.lit(True) if since is None else delivery_date >= since) & (
        F.lit(True) if before is None else delivery_date < before
    )


def _create_lake_with_orders(spark: SparkSession, rows: DataFrame) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    lake.append(Table.holding(_TABLE, rows.schema), rows)
    return lake


def _count_orders_by(orders: DataFrame, *group_columns: Column) -> DataFrame:
    return orders.groupBy(*group_columns).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
    )
