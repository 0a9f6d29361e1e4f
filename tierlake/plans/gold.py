"""Gold layer: aggregates of the silver tables. Values are not rounded."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.errors import CatalogConstraintError
from tierlake.functions.dates import timestamp_ntz_literal
from tierlake.plans.bronze import layer_transaction
from tierlake.plans.lineage import record_sources, pin_source
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.bucketing import get_or_create_bucketed_tables

log = logging.getLogger(__name__)


def _order_aggregates(total_alias: str) -> list[Column]:
    return [
        F.count("*").cast("int").alias("total_orders"),
        F.sum("total_amount").alias(total_alias),
        F.avg("total_amount").alias("avg_order_value"),
    ]


def order_analytics(orders: DataFrame) -> DataFrame:
    """Return the order count, revenue and average order value per month and status."""
    return orders.groupBy(*S.CALENDAR_FIELDS, "status").agg(
        *_order_aggregates("total_revenue")
    )


def customer_analytics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count, spend and average order value for each known customer with orders.

    Orders are aggregated before the join so that large accounts do not skew it.
    """
    metrics_df = orders.groupBy("customer_id").agg(*_order_aggregates("total_spent"))
    return customers.select("customer_id", F.col("name").alias("customer_name")).join(
        metrics_df, "customer_id"
    )


def spend_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("total_spent")
    )


def email_domain_analytics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders and spend per lowercased email domain, including customers without orders."""
    return (
        customers.join(spend_per_customer(orders), "customer_id", "left")
        .groupBy(F.lower("email_domain").alias("email_domain"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("is_active").alias("active_customers"),
            F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
            F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("total_spent"),
        )
    )


def quarterly_completion(orders: DataFrame) -> DataFrame:
    """Return the distinct customer count and order completion metrics per quarter."""
    is_completed = F.col("is_completed") == 1
    return orders.groupBy("year", "quarter").agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_if(is_completed).alias("completed_orders"),
        F.sum(F.when(is_completed, F.col("total_amount")).otherwise(0.0)).alias(
            "completed_revenue"
        ),
        (F.count_if(is_completed) / F.count("*")).alias("completion_rate"),
    )


@dataclass(frozen=True)
class Report:
    """A gold table, its silver source tables, and the function that computes it."""

    table: Table
    sources: Sequence[Table]
    compute: Callable[..., DataFrame]

    def rows(self, source_dfs: Sequence[DataFrame], run_time: datetime) -> DataFrame:
        report_df = self.compute(*source_dfs).withColumn(
            "created_at", timestamp_ntz_literal(run_time)
        )
        return report_df.select(*self.table.columns)


ORDER_ANALYTICS = Report(S.ORDER_ANALYTICS, [S.ORDERS_SILVER], order_analytics)
CUSTOMER_ANALYTICS = Report(
    S.CUSTOMER_ANALYTICS, [S.ORDERS_SILVER, S.CUSTOMERS_SILVER], customer_analytics
)
EMAIL_DOMAINS = Report(
    S.EMAIL_DOMAIN_ANALYTICS,
    [S.ORDERS_SILVER, S.CUSTOMERS_SILVER],
    email_domain_analytics,
)
QUARTERLY_COMPLETION = Report(
    S.QUARTERLY_COMPLETION, [S.ORDERS_SILVER], quarterly_completion
)
REPORTS = (ORDER_ANALYTICS, CUSTOMER_ANALYTICS, EMAIL_DOMAINS, QUARTERLY_COMPLETION)


def bucketed_rows(
    lake: Lakehouse,
    report: Report,
    buckets: int,
    run_time: datetime,
    ref: str | int = S.SILVER,
) -> DataFrame:
    """Compute a one-row-per-key report without a shuffle, using silver tables bucketed by that key.

    The first call for a silver version writes its buckets and shuffles the rows changed since the last bucketing.
    """
    key, *extra_keys = report.table.key
    if extra_keys or not all(key in source.columns for source in report.sources):
        raise CatalogConstraintError(
            f"{report.table.name} is not made per key of its sources, so buckets cannot serve it"
        )
    return get_or_create_bucketed_tables(
        lake, report.sources, ref, key, buckets
    ).per_key(lambda *dfs: report.rows(dfs, run_time))


def build(
    lake: Lakehouse,
    report: Report,
    run_time: datetime,
    marks: dict[str, str] | None = None,
    buckets: int | None = None,
) -> int:
    """Rebuild a gold table from the silver tables, bucketed if ``buckets`` is set, and return its row count."""
    sources = [pin_source(lake, table, S.SILVER) for table in report.sources]
    if buckets:
        report_df = bucketed_rows(lake, report, buckets, run_time, sources[0].commit_id)
    else:
        report_df = report.rows([source.read() for source in sources], run_time)
    with layer_transaction(lake, S.GOLD, f"Build {report.table.name}") as transaction:
        row_count = transaction.replace(report.table, report_df)
        record_sources(transaction, report.table, sources, marks)
    log.info("%s: %d rows", report.table.name, row_count)
    return row_count


def store(
    lake: Lakehouse, report: Report, source_dfs: Sequence[DataFrame], run_time: datetime
) -> int:
    """Overwrite a gold table from unsaved silver DataFrames and return its row count."""
    with layer_transaction(lake, S.GOLD, f"Build {report.table.name}") as transaction:
        return transaction.replace(report.table, report.rows(source_dfs, run_time))
