"""DuckDB reference SQL for the data quality queries."""

from tierlake.queries.common_sql import LAYER_CTES, is_nan


def _bronze_suite(group_expr: str) -> str:
    """Build SQL that runs the five bronze checks per value of ``group_expr``, a column name or a literal."""
    group_by_clause = "GROUP BY 1" if group_expr.isidentifier() else ""
    checks = [
        ("row_count", "*", "count(*)"),
        *(
            ("no_nulls", c, f"count(*) - count({c})")
            for c in ("order_id", "customer_id", "total_amount")
        ),
        ("unique", "order_id", "count(*) - count(DISTINCT [order_id])"),
    ]
    results_sql = " UNION ALL ".join(
        f"SELECT {group_expr} AS run, '{name}' AS check_name, '{column}' AS column_name, {count_expr} AS observed "
        f"FROM raw_orders {group_by_clause}"
        for name, column, count_expr in checks
    )
    return f"(SELECT *, (check_name = 'row_count') = (observed > 0) AS passed FROM ({results_sql}))"


BRONZE_QUALITY_REPORT = f"""
SELECT run AS table_name, * EXCLUDE (run), bool_and(passed) OVER () AS report_passed
FROM {_bronze_suite("'orders_bronze'")}
"""

QUALITY_TREND = f"""
SELECT run AS delivered_on, * EXCLUDE (run),
       lag(observed) OVER (PARTITION BY check_name, column_name ORDER BY run) AS previous_observed,
       coalesce(NOT passed AND observed > previous_observed, false) AS degraded
FROM {_bronze_suite("delivered_on")}
"""

RANGE_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({value} < {low}) AS below_count,
               count(*) FILTER ({value} > {high} OR {is_nan(value)}) AS above_count,
               count(*) - count({value}) AS null_count, below_count + above_count = 0 AS passed
        FROM {table}"""
    for name, table, value, low, high in [
        ("amount", "raw_orders", "total_amount", 10, 1000),
        ("order_year", "raw_orders", "year(order_date)", 2024, 2024),
        ("order_month", "raw_orders", "month(order_date)", 1, 12),
        ("age", "stored_users", "age", 0, 120),
    ]
)

_TEXT_COLUMNS = {
    "raw_orders": "order_id customer_id status",
    "raw_customers": "customer_id name email",
}
_OTHER_COLUMNS = {
    "raw_orders": "order_date total_amount created_at delivered_on",
    "raw_customers": "signup_date is_active delivered_on",
}


def _count_violations(table: str, column: str) -> str:
    low, high = (
        f"CASE WHEN NOT {is_nan(bound)} THEN {bound} END"
        for bound in ("min_value", "max_value")
    )
    count_queries = {
        "not_null": f"SELECT count(*) FROM {table} WHERE {column} IS NULL",
        "unique": f"SELECT (SELECT count(*) FROM {table}) - count(*) FROM (SELECT DISTINCT {column} FROM {table})",
    }
    if column == "total_amount":
        is_out_of_range = f"{is_nan(column)} OR {column} < {low} OR {column} > {high}"
        count_queries["range"] = f"SELECT count(*) FROM {table} WHERE {is_out_of_range}"
    if column in _TEXT_COLUMNS[table].split():
        count_queries["max_length"] = (
            f"SELECT count(*) FROM {table} WHERE length({column}) > {high}"
        )
    return " UNION ALL ".join(
        f"""SELECT rule_id, ({count_query}) AS violations FROM check_rules r
            WHERE table_name = '{table}' AND column_name = '{column}' AND rule_name = '{rule}'"""
        for rule, count_query in count_queries.items()
    )


_VIOLATIONS = " UNION ALL ".join(
    _count_violations(table, column)
    for table in _TEXT_COLUMNS
    for column in f"{_TEXT_COLUMNS[table]} {_OTHER_COLUMNS[table]}".split()
)

RULE_TABLE_CHECKS = f"""
SELECT rule_id,
       CASE WHEN violations IS NULL THEN 'skipped' WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS outcome,
       violations, CASE WHEN violations > 0 THEN error_message END AS message
FROM check_rules LEFT JOIN ({_VIOLATIONS}) USING (rule_id)
"""

DELIVERY_VOLUME_BASELINE = """
WITH calendar AS (
    SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE AS delivered_on
    FROM raw_orders),
days AS (
    SELECT delivered_on, coalesce(n, 0) AS row_count, delivered_on - DATE '2024-01-01' AS x,
           row_number() OVER (ORDER BY delivered_on DESC) > 28 AS is_training, dayofweek(delivered_on) AS weekday
    FROM calendar LEFT JOIN (SELECT delivered_on, count(*) AS n FROM raw_orders GROUP BY 1) USING (delivered_on)),
weekdays AS (
    SELECT weekday, avg(x) AS mean_x, avg(row_count) AS mean_y,
           sum(regr_sxy(row_count, x)) OVER () / sum(regr_sxx(row_count, x)) OVER () AS slope,
           sum(count(*)) OVER () AS training_days
    FROM days WHERE is_training GROUP BY weekday),
fitted AS (
    SELECT delivered_on, row_count, is_training,
           CASE WHEN training_days >= 14 THEN mean_y + slope * (x - mean_x) END AS expected_rows
    FROM days LEFT JOIN weekdays USING (weekday))
SELECT *, abs(row_count - expected_rows) > 1 AND abs(row_count - expected_rows)
    > 3 * (SELECT sqrt(avg((row_count - expected_rows) ** 2)) FROM fitted WHERE is_training) AS is_alert
FROM fitted
"""

QUALITY_GATED_APPEND = f"""
WITH {LAYER_CTES}
SELECT delivered_on, count(*) AS batch_rows, count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_id) AS null_customer_ids, null_order_ids + null_customer_ids = 0 AS passed,
       CASE WHEN passed THEN coalesce(any_value(complete), 0) ELSE 0 END AS rows_written
FROM raw_orders LEFT JOIN (SELECT delivered_on, count(*) AS complete FROM orders_bronze GROUP BY 1) USING (delivered_on)
GROUP BY delivered_on
"""


def _audit_and_publish_ctes(load_no: int, batch_sql: str) -> str:
    """Build CTEs that audit ``main_<load_no - 1>`` plus the rows of ``batch_sql`` and define ``main_<load_no>``."""
    return f"""
branch_{load_no} AS (SELECT * FROM main_{load_no - 1} UNION ALL {batch_sql}),
audit_{load_no} AS (
    SELECT {load_no} AS load_no, count(*) AS branch_rows,
           3 * count(*) - count(order_id) - count(customer_id) - count(total_amount) AS null_values,
           count(*) - count(DISTINCT [order_id]) AS duplicate_rows,
           branch_rows > 0 AND null_values = 0 AND duplicate_rows = 0 AS published
    FROM branch_{load_no}),
main_{load_no} AS (
    SELECT * FROM branch_{load_no} WHERE (SELECT published FROM audit_{load_no})
    UNION ALL SELECT * FROM main_{load_no - 1} WHERE NOT (SELECT published FROM audit_{load_no}))"""


_DEDUPLICATED_ORDERS = (
    "SELECT * FROM (SELECT DISTINCT ON (order_id) * FROM orders_bronze WHERE {})"
)
_IS_LATE = "delivered_on >= DATE '2024-07-01'"

WRITE_AUDIT_PUBLISH = f"""
WITH {LAYER_CTES},
main_0 AS (SELECT * FROM raw_orders WHERE false),
{_audit_and_publish_ctes(1, _DEDUPLICATED_ORDERS.format(f"NOT {_IS_LATE}"))},
{_audit_and_publish_ctes(2, f"SELECT * FROM raw_orders WHERE {_IS_LATE}")},
{_audit_and_publish_ctes(3, _DEDUPLICATED_ORDERS.format(f"{_IS_LATE} AND order_id NOT IN (SELECT order_id FROM main_2)"))}
{" UNION ALL ".join(f"SELECT *, (SELECT count(*) FROM main_{n}) AS main_rows FROM audit_{n}" for n in (1, 2, 3))}
"""
