"""Standard data quality suites for orders and customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.numbers import is_positive
from tierlake.quality.checks import Check, has_rows, no_nulls, unique


def bronze_order_checks() -> list[Check]:
    """Return checks requiring at least one order, non-null IDs and amounts, and unique order IDs."""
    return [
        has_rows(),
        *map(no_nulls, ("order_id", "customer_id", "total_amount")),
        unique("order_id"),
    ]


def delivery_checks() -> list[Check]:
    """Return pre-load checks requiring a non-empty delivery with non-null order and customer IDs."""
    return [has_rows(), no_nulls("order_id"), no_nulls("customer_id")]


def order_violation_conditions() -> dict[str, Column]:
    """Return named predicates that flag orders as invalid for publishing."""
    return {
        "null_customer_id": F.col("customer_id").isNull(),
        "null_total_amount": F.col("total_amount").isNull(),
        "bad_amount": ~is_positive(F.col("total_amount")),
    }


def customer_violation_conditions() -> dict[str, Column]:
    """Return named predicates that flag customers as invalid for publishing."""
    return {"null_name": F.col("name").isNull(), "null_email": F.col("email").isNull()}
