"""Queries for CSV and JSON ingestion, exports and sample data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.plans import bronze, exports
from tierlake.queries import RUN_TIME
from tierlake.scratch import create_scratch_dir
from tierlake.sources import csv_lines, landing, samples
from tierlake.sources.csv_files import read_csv, write_csv
from tierlake.sources.landing import read_source
from tierlake.warehouse import Lakehouse
from tierlake.warehouse.loading import rejects_table_name


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed order CSV files into bronze, rejecting any file with an invalid line."""
    lake = Lakehouse.temporary(spark)
    bronze.ingest_csv_files(
        lake, S.ORDERS_BRONZE, read_source(spark, data_dir, landing.ORDER_CSV_LINES)
    )
    return lake.read(S.ORDERS_BRONZE, S.BRONZE)


def bronze_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed customer CSV files into bronze, rejecting any file with an invalid line."""
    lake = Lakehouse.temporary(spark)
    bronze.ingest_csv_files(
        lake,
        S.CUSTOMERS_BRONZE,
        read_source(spark, data_dir, landing.CUSTOMER_CSV_LINES),
    )
    return lake.read(S.CUSTOMERS_BRONZE, S.BRONZE)


def order_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid order CSV lines and return the quarantined lines with their rejection reasons."""
    lake = Lakehouse.temporary(spark)
    bronze.ingest_csv_lines(
        lake, S.ORDERS_BRONZE, read_source(spark, data_dir, landing.ORDER_CSV_LINES)
    )
    return lake.read(bronze.rejected_lines_table(S.ORDERS_BRONZE), S.BRONZE)


def customers_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the JSON responses that match the customer schema, quarantining the rest."""
    lake = Lakehouse.temporary(spark)
    table = S.CUSTOMER_RESPONSES_BRONZE
    bronze.ingest_json_lines(
        lake, table, read_source(spark, data_dir, landing.CUSTOMER_JSON_LINES)
    )
    return lake.read(table, S.BRONZE)


def bronze_append_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order feed to bronze and return the rejected rows, listing their null required fields."""
    lake = Lakehouse.temporary(spark)
    bronze.ingest_rows(
        lake, S.ORDERS_BRONZE, read_source(spark, data_dir, landing.ORDER_FEED)
    )
    return lake.read(rejects_table_name(S.ORDERS_BRONZE), S.BRONZE)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each landed order and customer file."""
    orders, customers = (
        csv_lines.infer_types(read_source(spark, data_dir, lines)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, lines in (
            ("orders", landing.ORDER_CSV_LINES),
            ("customers", landing.CUSTOMER_CSV_LINES),
        )
    )
    return orders.union(customers)


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position and type mismatch count of each expected column in each landed order file."""
    return csv_lines.check_columns(
        read_source(spark, data_dir, landing.ORDER_CSV_LINES), S.ORDERS_BRONZE.schema
    )


def orders_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order feed to CSV and read it back in a lossless round trip."""
    orders = read_source(spark, data_dir, landing.ORDER_FEED)
    output_dir = f"{create_scratch_dir(spark, 'export')}/orders"
    write_csv(orders, output_dir)
    return read_csv(spark, output_dir, orders.schema)


def sample_orders_export(
    spark: SparkSession, data_dir: str, seed: int = samples.DEFAULT_SEED
) -> DataFrame:
    """Export seeded load-test orders to CSV, matching the feed's row count, and read them back."""
    row_count = read_source(spark, data_dir, landing.ORDER_FEED).count()
    return exports.export_sample_orders(
        spark,
        f"{create_scratch_dir(spark, 'export')}/orders",
        RUN_TIME,
        row_count,
        seed=seed,
    )


def sample_customers_export(
    spark: SparkSession, data_dir: str, seed: int = samples.DEFAULT_SEED
) -> DataFrame:
    """Export seeded load-test customers to CSV, matching the feed's row count, and read them back."""
    row_count = read_source(spark, data_dir, landing.CUSTOMER_FEED).count()
    return exports.export_sample_customers(
        spark, f"{create_scratch_dir(spark, 'export')}/customers", row_count, seed
    )


def development_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Export a sample of customers with all their orders and return row counts per customer."""
    feeds = {
        table: read_source(spark, data_dir, table)
        for table in (landing.CUSTOMER_FEED, landing.ORDER_FEED)
    }
    output_dir = create_scratch_dir(spark, "sample")
    exports.export_development_sample(feeds, output_dir, fraction, seed)
    customers, orders = (
        read_source(spark, output_dir, table).select("customer_id") for table in feeds
    )
    combined_df = customers.withColumn("is_order", F.lit(False)).union(
        orders.withColumn("is_order", F.lit(True))
    )
    return combined_df.groupBy("customer_id").agg(
        F.count_if(~F.col("is_order")).alias("customer_rows"),
        F.count_if("is_order").alias("order_rows"),
    )
