"""Read-optimized layouts of the silver tables: clustering for lookups and bucketing for joins."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.plans import deliveries, gold, incremental, silver
from tierlake.queries import RUN_TIME
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED, read_feed, read_source
from tierlake.warehouse import Lakehouse, clustering
from tierlake.warehouse.parts import Period

log = logging.getLogger(__name__)

Lookups = Mapping[str, clustering.Lookup]

SERVED_COLUMNS = ("customer_id", "order_date", "total_amount", "order_id")
LOOKUPS = {
    "customer": "customer_id = 'CUST000000003'",
    "date": Period("order_date", datetime(2024, 3, 1), datetime(2024, 3, 8)),
    "amount": "total_amount > 1000",
    "order": "order_id IN ('ORD0010000100', 'ORD0010001900')",
    "all": "true",
}

# Target row group count, so that a small test table resembles one partition of a large table.
_TRIAL_GROUPS = 256


def silver_clustered_lookups(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SERVED_COLUMNS,
    lookups: Lookups = LOOKUPS,
) -> DataFrame:
    """Cluster the silver orders by ``columns`` and return the orders matching each lookup."""
    lake = _create_lake_with_clustered_orders(spark, data_dir, columns)
    for cost in clustering.lookup_costs(
        lake, S.ORDERS_SILVER, lookups, S.SILVER
    ).collect():
        log.info(
            "lookup %s reads %.1f%% of the stored orders",
            cost.lookup,
            100 * cost.read_share,
        )
    lookup_dfs = (
        clustering.read_with_lookup(lake, S.ORDERS_SILVER, lookup, S.SILVER).withColumn(
            "lookup", F.lit(name)
        )
        for name, lookup in lookups.items()
    )
    return reduce(DataFrame.union, lookup_dfs).select(
        "lookup", "order_id", *S.ORDER_VALUE_FIELDS
    )


def silver_lookup_costs(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SERVED_COLUMNS,
    lookups: Lookups = LOOKUPS,
) -> DataFrame:
    """Return the fraction of silver orders that each lookup scans, before and after clustering."""
    lake = _create_lake_with_clustered_orders(spark, data_dir, columns)
    versions = {False: lake.catalog.resolve(S.SILVER).parent_id, True: S.SILVER}
    costs = (
        clustering.lookup_costs(lake, S.ORDERS_SILVER, lookups, ref).withColumn(
            "clustered", F.lit(is_clustered)
        )
        for is_clustered, ref in versions.items()
    )
    return reduce(DataFrame.union, costs)


def gold_customer_bucketed(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Compute gold customer metrics from silver tables bucketed by customer to avoid a shuffle."""
    lake = Lakehouse.temporary(spark)
    for silver_spec, feed in (
        (silver.ORDERS, ORDER_FEED),
        (silver.CUSTOMERS, CUSTOMER_FEED),
    ):
        silver.store(lake, silver_spec, read_source(spark, data_dir, feed), RUN_TIME)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return gold.bucketed_rows(lake, gold.CUSTOMER_ANALYTICS, buckets, RUN_TIME)


def gold_customer_rebucketed(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 12, 30),
    buckets: int | None = None,
) -> DataFrame:
    """Compute gold customer metrics after bucketing the deliveries before ``cutoff`` and then loading the rest.

    The incremental load shuffles only the changed silver rows into their buckets.
    """
    lake, buckets = Lakehouse.temporary(spark), buckets or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    pipelines = (
        (ORDER_FEED, S.DATED_ORDERS_BRONZE, silver.ORDERS_BY_MONTH),
        (CUSTOMER_FEED, S.DATED_CUSTOMERS_BRONZE, silver.CUSTOMERS),
    )

    def load_and_aggregate(delivery_filter: Column) -> DataFrame:
        for feed, bronze_table, silver_spec in pipelines:
            deliveries.ingest_new(
                lake,
                bronze_table,
                read_feed(spark, data_dir, feed).filter(delivery_filter),
            )
            incremental.refresh_silver(lake, silver_spec, RUN_TIME)
        return gold.bucketed_rows(lake, gold.CUSTOMER_ANALYTICS, buckets, RUN_TIME)

    load_and_aggregate(F.col(S.DELIVERED_ON) < cutoff)
    return load_and_aggregate(F.lit(True))


def _create_lake_with_clustered_orders(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    row_count = silver.store(
        lake, silver.ORDERS, read_source(spark, data_dir, ORDER_FEED), RUN_TIME
    ).loaded
    rows_per_group = min(row_count // _TRIAL_GROUPS + 1, clustering.ROWS_PER_GROUP)
    clustering.cluster(lake, S.ORDERS_SILVER, columns, S.SILVER, rows_per_group)
    return lake
