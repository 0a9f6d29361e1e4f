"""Generate seeded sample orders and customers at any scale, for load testing and getting started.

Each row depends only on the seed and its row ID, so any cluster generates the same data, in
parallel and without a shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.dates import days_after, timestamp_ntz_literal
from tierlake.functions.draws import choice, uniform, uniform_to_int
from tierlake.functions.text import format_padded_id

DEFAULT_SEED = 42
DEFAULT_ORDERS = 1000
DEFAULT_CUSTOMERS = 200

# Values are sampled uniformly from these inclusive ranges.
FIRST_ORDER_DAY = date(2024, 1, 1)
ORDER_DAYS = 365
FIRST_SIGNUP_DAY = date(2023, 1, 1)
SIGNUP_DAYS = 500
MIN_AMOUNT, MAX_AMOUNT = 10, 1000
STATUSES = ("pending", "completed", "cancelled", "refunded")

_ROWS_PER_TASK = 2_000_000


def generate_orders(
    spark: SparkSession,
    run_time: datetime,
    num_rows: int = DEFAULT_ORDERS,
    num_customers: int = DEFAULT_CUSTOMERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate orders 1 to ``num_rows``, placed by the first ``num_customers`` sample customers."""
    row_id = F.col("id")
    random_cols = {
        name: uniform(seed, name, row_id)
        for name in ("customer", "day", "amount", "status")
    }
    return _numbers(spark, num_rows).select(
        format_padded_id("ORD", row_id, 6).alias("order_id"),
        format_padded_id(
            "CUST", uniform_to_int(random_cols["customer"], 1, num_customers), 4
        ).alias("customer_id"),
        days_after(
            FIRST_ORDER_DAY, uniform_to_int(random_cols["day"], 0, ORDER_DAYS)
        ).alias("order_date"),
        (
            uniform_to_int(random_cols["amount"], MIN_AMOUNT * 100, MAX_AMOUNT * 100)
            / 100
        ).alias("total_amount"),
        choice(random_cols["status"], STATUSES).alias("status"),
        timestamp_ntz_literal(run_time).alias("created_at"),
    )


def generate_customers(
    spark: SparkSession, num_rows: int = DEFAULT_CUSTOMERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers 1 to ``num_rows``."""
    row_id = F.col("id")
    signup_offset_days = uniform_to_int(uniform(seed, "signup", row_id), 0, SIGNUP_DAYS)
    return _numbers(spark, num_rows).select(
        format_padded_id("CUST", row_id, 4).alias("customer_id"),
        F.concat(F.lit("Customer "), row_id.cast("string")).alias("name"),
        F.concat(F.lit("customer"), row_id.cast("string"), F.lit("@example.com")).alias(
            "email"
        ),
        days_after(FIRST_SIGNUP_DAY, signup_offset_days).alias("signup_date"),
        (uniform(seed, "active", row_id) < 0.5).alias("is_active"),
    )


def _numbers(spark: SparkSession, num_rows: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(
        1, num_rows + 1, numPartitions=max(1, min(num_partitions, num_rows // 1000))
    )
