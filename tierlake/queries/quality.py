"""Data quality checks on the feeds, and loads gated on those checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.frames import create_local_df
from tierlake.functions.columns import all_not_null
from tierlake.operators.dedup import get_latest_per_key
from tierlake.quality import gates, rules, trend, volume
from tierlake.quality.checks import Bounds, quality_report, range_report, run_checks
from tierlake.quality.suites import bronze_order_checks, delivery_checks
from tierlake.sources.landing import (
    CHECK_RULES,
    CUSTOMER_FEED,
    ORDER_FEED,
    STORED_USERS,
    read_source,
)
from tierlake.warehouse import Lakehouse, Table


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard bronze suite on the order feed and return per-check and overall results."""
    return quality_report(
        read_source(spark, data_dir, ORDER_FEED),
        bronze_order_checks(),
        S.ORDERS_BRONZE.name,
    )


def range_checks(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Count the amounts, order dates and ages outside their expected inclusive bounds."""
    order_ranges = {
        "amount": Bounds(F.col("total_amount"), 10, 1000),
        "order_year": Bounds(F.year("order_date"), year, year),
        "order_month": Bounds(F.month("order_date"), 1, 12),
    }
    orders = range_report(read_source(spark, data_dir, ORDER_FEED), order_ranges)
    return orders.union(
        range_report(
            read_source(spark, data_dir, STORED_USERS),
            {"age": Bounds(F.col("age"), 0, 120)},
        )
    )


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule table against the order and customer feeds and return each rule's outcome."""
    feeds = {
        table.name: read_source(spark, data_dir, table)
        for table in (ORDER_FEED, CUSTOMER_FEED)
    }
    return rules.apply_rules(read_source(spark, data_dir, CHECK_RULES), feeds)


def delivery_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order volume with its baseline and flag anomalies."""
    return volume.compute_volume_baseline(
        read_source(spark, data_dir, ORDER_FEED), S.DELIVERED_ON
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the bronze suite's results per delivery and return them with degraded checks flagged."""
    lake = Lakehouse.temporary(spark)
    results = run_checks(
        read_source(spark, data_dir, ORDER_FEED),
        bronze_order_checks(),
        by=[S.DELIVERED_ON],
    )
    trend.record_results(lake, S.ORDERS_BRONZE.name, results)
    return trend.add_trend_columns(lake.read(trend.QUALITY_HISTORY)).drop("table_name")


def quality_gated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append passing deliveries to bronze and return the check results and rows written per delivery."""
    lake = Lakehouse.temporary(spark)
    table = S.DATED_ORDERS_BRONZE
    date_col = S.DELIVERED_ON
    lake.create_branch(S.BRONZE)
    feed = read_source(spark, data_dir, ORDER_FEED)
    results = gates.append_passing_deliveries(
        lake, table, feed, date_col, delivery_checks(), S.BRONZE
    )
    metrics = {
        "batch_rows": "*",
        "null_order_ids": "order_id",
        "null_customer_ids": "customer_id",
    }
    check_summary = results.groupBy(date_col).agg(
        *(
            F.max(F.when(F.col("column_name") == c, F.col("observed"))).alias(name)
            for name, c in metrics.items()
        ),
        F.bool_and("passed").alias("passed"),
    )
    written_counts = (
        lake.read(table, S.BRONZE)
        .groupBy(date_col)
        .agg(F.count("*").alias("rows_written"))
    )
    return check_summary.join(written_counts, date_col, "left").fillna(
        {"rows_written": 0}
    )


def write_audit_publish(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Run three write-audit-publish loads through staging branches and return each audit's metrics and outcome.

    The first load contains the cleaned deliveries before ``cutoff``. The remaining deliveries are
    then staged twice: first raw, then cleaned.
    """
    lake = Lakehouse.temporary(spark)
    feed = read_source(spark, data_dir, ORDER_FEED)
    table = lake.create_table(Table.holding("orders", feed.schema))
    initial = feed.filter(F.col(S.DELIVERED_ON) < cutoff)
    increment = feed.filter(F.col(S.DELIVERED_ON) >= cutoff)

    def clean_orders(df: DataFrame) -> DataFrame:
        latest = get_latest_per_key(
            df.filter(all_not_null(df.columns)), ["order_id"], ["created_at"]
        )
        return latest.join(
            lake.read(table).select("order_id").distinct(), "order_id", "left_anti"
        )

    report, main_row_count = [], 0
    for load_no, get_batch in enumerate(
        [
            lambda: clean_orders(initial),
            lambda: increment,
            lambda: clean_orders(increment),
        ],
        1,
    ):
        audit = gates.write_audit_publish(
            lake, table, get_batch(), bronze_order_checks(), f"load-{load_no}"
        )
        if audit.published:
            main_row_count = lake.read(table).count()
        report.append(
            (
                load_no,
                *map(audit.observed, ("row_count", "no_nulls", "unique")),
                audit.published,
                main_row_count,
            )
        )
    schema = (
        "load_no int, branch_rows bigint, null_values bigint, duplicate_rows bigint, "
        "published boolean, main_rows bigint"
    )
    return create_local_df(spark, report, schema)
