"""Profiling of the raw feeds: exact statistics, and approximations for very large tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.functions.text import normalize_label
from tierlake.operators import profile, sketches
from tierlake.operators.dedup import find_duplicate_keys
from tierlake.plans import audits
from tierlake.sources.landing import (
    CUSTOMER_FEED,
    ORDER_FEED,
    USER_UPLOADS,
    read_source,
)

_PERIOD = "delivery_period"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the row counts, distinct id counts and value ranges of the order and customer feeds."""
    return audits.summarize(
        read_source(spark, data_dir, ORDER_FEED),
        read_source(spark, data_dir, CUSTOMER_FEED),
    )


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and exact distinct counts for every column of the feeds and the user uploads."""
    profiles = (
        profile.column_counts(read_source(spark, data_dir, table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (ORDER_FEED, CUSTOMER_FEED, USER_UPLOADS)
    )
    return reduce(DataFrame.union, profiles)


def orders_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, min and max per order column, and the amount's mean, standard deviation and exact quartiles."""
    return profile.describe(
        read_source(spark, data_dir, ORDER_FEED).select(*S.ORDER_FIELDS)
    )


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order status with its frequency and normalized value."""
    counts = profile.value_counts(read_source(spark, data_dir, ORDER_FEED), "status")
    return counts.select(
        "status",
        normalize_label(F.col("status")).alias("cleaned_status"),
        "row_count",
        "row_share",
    )


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids, distinguishing exact duplicates from differing versions."""
    orders = read_source(spark, data_dir, ORDER_FEED)
    return find_duplicate_keys(
        orders, "order_id", [*S.ORDER_VALUE_FIELDS, "created_at"], S.DELIVERED_ON
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per delivery month and overall."""
    columns = {"distinct_order_ids": "order_id", "distinct_customer_ids": "customer_id"}
    return sketches.estimate_distinct_counts(
        _read_orders_with_month(spark, data_dir), _PERIOD, columns
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quartiles per delivery month and overall."""
    estimates = sketches.estimate_quantiles(
        _read_orders_with_month(spark, data_dir), _PERIOD, "total_amount"
    )
    return estimates.withColumnRenamed("estimate", "amount")


def approx_frequent_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the heavy-hitter customer ids in the order feed with their estimated row counts."""
    return sketches.find_heavy_hitters(
        read_source(spark, data_dir, ORDER_FEED), "customer_id", min_share
    )


def _read_orders_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    month = F.substring_index(F.col(S.DELIVERED_ON).cast("string"), "-", 2)
    return read_source(spark, data_dir, ORDER_FEED).withColumn(_PERIOD, month)
