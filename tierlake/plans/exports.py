"""Sample data exports for load testing and development."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.sampling import sample_by_key
from tierlake.plans.audits import summarize_customers, summarize_orders
from tierlake.sources import samples
from tierlake.sources.csv_files import read_csv, write_csv
from tierlake.sources.landing import source_path
from tierlake.warehouse import Table

log = logging.getLogger(__name__)


def export_sample_orders(
    spark: SparkSession,
    output_dir: str,
    run_time: datetime,
    num_orders: int = samples.DEFAULT_ORDERS,
    num_customers: int = samples.DEFAULT_CUSTOMERS,
    seed: int = samples.DEFAULT_SEED,
) -> DataFrame:
    """Write seeded sample orders as CSV to a new directory, log a summary, and return the exported data."""
    orders = samples.generate_orders(spark, run_time, num_orders, num_customers, seed)
    write_csv(orders, output_dir)
    log.info(
        "sample orders in %s: %s", output_dir, summarize_orders(orders).first().asDict()
    )
    return read_csv(spark, output_dir, orders.schema)


def export_sample_customers(
    spark: SparkSession,
    output_dir: str,
    num_customers: int = samples.DEFAULT_CUSTOMERS,
    seed: int = samples.DEFAULT_SEED,
) -> DataFrame:
    """Write seeded sample customers as CSV to a new directory, log a summary, and return the exported data."""
    customers = samples.generate_customers(spark, num_customers, seed)
    write_csv(customers, output_dir)
    log.info(
        "sample customers in %s: %s",
        output_dir,
        summarize_customers(customers).first().asDict(),
    )
    return read_csv(spark, output_dir, customers.schema)


def export_development_sample(
    feeds: Mapping[Table, DataFrame], output_dir: str, fraction: float, seed: int
) -> None:
    """Write a small landing directory containing all rows from every feed for a sample of customers.

    Dirty data is preserved, so jobs hit the same data quality issues in development as in production.
    """
    for table, df in feeds.items():
        sample_by_key(df, "customer_id", fraction, seed).write.parquet(
            source_path(output_dir, table)
        )
