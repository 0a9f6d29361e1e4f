"""Schemas for the shop's source data and its bronze, silver and gold tables.

All layer table fields are required except tracking columns. All timestamps are in UTC, stored without a time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tierlake.warehouse.tables import Table

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()

# Each layer is written to the branch with the same name.
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

DELIVERED_ON = "delivered_on"

ORDER_VALUE_FIELDS = {
    "customer_id": STRING,
    "order_date": TIMESTAMP,
    "total_amount": DOUBLE,
    "status": STRING,
}
ORDER_FIELDS = {"order_id": STRING, **ORDER_VALUE_FIELDS, "created_at": TIMESTAMP}
CUSTOMER_VALUE_FIELDS = {
    "name": STRING,
    "email": STRING,
    "signup_date": TIMESTAMP,
    "is_active": BOOLEAN,
}
CUSTOMER_FIELDS = {"customer_id": STRING, **CUSTOMER_VALUE_FIELDS}
CALENDAR_FIELDS = {"year": INT, "month": INT, "quarter": INT}
SOURCE_LINE_FIELDS = {"file_name": STRING, "line_no": LONG}

# Bronze stores raw rows. Daily feeds also track each row's delivery date, and loads with lineage track
# its source file. These variants share the same tables: each load adds its own tracking columns.
ORDERS_BRONZE = Table.declare("orders_bronze", ORDER_FIELDS)
CUSTOMERS_BRONZE = Table.declare("customers_bronze", CUSTOMER_FIELDS)
DATED_ORDERS_BRONZE = ORDERS_BRONZE.with_tracking({DELIVERED_ON: DATE})
DATED_CUSTOMERS_BRONZE = CUSTOMERS_BRONZE.with_tracking({DELIVERED_ON: DATE})
ORDERS_BRONZE_WITH_LINEAGE = ORDERS_BRONZE.with_tracking({"file_name": STRING})
CUSTOMER_RESPONSES_BRONZE = Table.declare(
    "customer_responses_bronze", {**SOURCE_LINE_FIELDS, **CUSTOMER_FIELDS}
)
USERS_BRONZE = Table.declare(
    "users_bronze",
    {"user_id": LONG, "email": STRING, "age": INT, "created_at": TIMESTAMP},
    optional=["age", "created_at"],
)

# Silver stores one cleaned row per order and per customer.
ORDERS_SILVER = Table.declare(
    "orders_silver",
    {
        "order_id": STRING,
        **ORDER_VALUE_FIELDS,
        **CALENDAR_FIELDS,
        "is_completed": INT,
        "processed_at": TIMESTAMP,
    },
    key=["order_id"],
)
# Most updates affect recent orders, and sorting by date clusters those into a few files.
ORDERS_SILVER_BY_MONTH = ORDERS_SILVER.partitioned_by("year", "month").with_files(
    sorted_by=("order_date",)
)
CUSTOMERS_SILVER = Table.declare(
    "customers_silver",
    {**CUSTOMER_FIELDS, "email_domain": STRING, "processed_at": TIMESTAMP},
    key=["customer_id"],
)
CUSTOMERS_CURRENT = Table.declare(
    "customers_current",
    {**CUSTOMER_FIELDS, "first_delivered_on": DATE, "last_delivered_on": DATE},
    key=["customer_id"],
)

# Gold stores aggregates.
ORDER_ANALYTICS = Table.declare(
    "order_analytics",
    {
        **CALENDAR_FIELDS,
        "status": STRING,
        "total_orders": INT,
        "total_revenue": DOUBLE,
        "avg_order_value": DOUBLE,
        "created_at": TIMESTAMP,
    },
    key=["year", "month", "status"],
)
ORDER_LINEAGE = Table.declare(
    "order_lineage",
    {
        "year": INT,
        "month": INT,
        "status": STRING,
        "file_name": STRING,
        "total_orders": LONG,
        "total_revenue": DOUBLE,
    },
    key=["year", "month", "status", "file_name"],
)
CUSTOMER_ANALYTICS = Table.declare(
    "customer_analytics",
    {
        "customer_id": STRING,
        "customer_name": STRING,
        "total_orders": INT,
        "total_spent": DOUBLE,
        "avg_order_value": DOUBLE,
        "created_at": TIMESTAMP,
    },
    key=["customer_id"],
)
EMAIL_DOMAIN_ANALYTICS = Table.declare(
    "email_domain_analytics",
    {
        "email_domain": STRING,
        "customers": LONG,
        "active_customers": LONG,
        "total_orders": LONG,
        "total_spent": DOUBLE,
    },
    key=["email_domain"],
)
QUARTERLY_COMPLETION = Table.declare(
    "quarterly_completion",
    {
        "year": INT,
        "quarter": INT,
        "total_orders": LONG,
        "distinct_customers": LONG,
        "completed_orders": LONG,
        "completed_revenue": DOUBLE,
        "completion_rate": DOUBLE,
    },
    key=["year", "quarter"],
)
RETENTION_COUNT_COLUMNS = [
    f"{kind}_customers" for kind in ("active", "new", "retained", "returning", "lost")
]
CUSTOMER_RETENTION = Table.declare(
    "customer_retention",
    {
        "year": INT,
        "month": INT,
        **dict.fromkeys([*RETENTION_COUNT_COLUMNS, "customers_to_date"], LONG),
    },
    key=["year", "month"],
)

LAYER_TABLES = {
    BRONZE: (ORDERS_BRONZE.name, CUSTOMERS_BRONZE.name),
    SILVER: (ORDERS_SILVER.name, CUSTOMERS_SILVER.name),
    GOLD: (ORDER_ANALYTICS.name, CUSTOMER_ANALYTICS.name),
}
