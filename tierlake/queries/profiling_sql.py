"""DuckDB reference SQL for the exact profiling queries."""

from tierlake.queries.common_sql import is_nan, trim_whitespace

DATASET_SUMMARY = f"""
SELECT count(*) AS order_rows, count(DISTINCT [order_id]) AS distinct_order_ids,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       min(total_amount) FILTER (NOT {is_nan("total_amount")}) AS min_amount,
       max(total_amount) FILTER (NOT {is_nan("total_amount")}) AS max_amount,
       (SELECT count(*) FROM raw_customers) AS customer_rows,
       (SELECT count(DISTINCT [customer_id]) FROM raw_customers) AS distinct_customer_ids,
       (SELECT count(*) FROM raw_customers WHERE is_active) AS active_customers
FROM raw_orders
"""

_COLUMNS = {
    "raw_orders": "order_id customer_id order_date total_amount status created_at delivered_on",
    "raw_customers": "customer_id name email signup_date is_active delivered_on",
    "raw_users": "row_id upload user_id email age created_at",
}

COLUMN_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               (SELECT count(*) FROM (SELECT DISTINCT {column} FROM {table})) AS distinct_count
        FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns.split()
)


def _describe_column(column: str, statistics: str) -> str:
    return f"""SELECT '{column}' AS column_name, count({column}) AS value_count,
                      count(*) - count({column}) AS null_count, {statistics}
               FROM (SELECT *, CASE WHEN NOT {is_nan("total_amount")} AND NOT isinf(total_amount)
                                    THEN total_amount END AS x FROM raw_orders)"""


ORDERS_DESCRIBE = " UNION ALL BY NAME ".join(
    [
        _describe_column(
            "total_amount",
            """avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value""",
        ),
        *(
            _describe_column(c, f"min({c}) AS min_text, max({c}) AS max_text")
            for c in ("order_id", "customer_id", "status")
        ),
        *(
            _describe_column(c, f"min({c}) AS min_time, max({c}) AS max_time")
            for c in ("order_date", "created_at")
        ),
    ]
)

STATUS_VALUE_COUNTS = f"""
SELECT status, {trim_whitespace("lower(status)")} AS cleaned_status, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM raw_orders) AS row_share
FROM raw_orders GROUP BY status
"""

DUPLICATE_ORDER_IDS = """
SELECT order_id, count(*) AS row_count,
       count(DISTINCT (customer_id, order_date, total_amount, status, created_at)) AS version_count,
       min(delivered_on) AS first_delivered_on, max(delivered_on) AS last_delivered_on
FROM raw_orders GROUP BY order_id HAVING count(*) > 1
"""
