"""DuckDB reference SQL for the branching queries."""

from tierlake.queries.common_sql import is_positive

BRANCH_ISOLATED_WRITES = f"""
SELECT branch, date_trunc('month', delivered_on)::DATE AS delivery_month, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_order_ids
FROM (SELECT 'main' AS branch, * FROM raw_orders WHERE delivered_on < DATE '2024-08-01'
      UNION ALL SELECT 'dev', * FROM raw_orders
      UNION ALL SELECT 'staging', * FROM raw_orders
      WHERE delivered_on < DATE '2024-07-01' AND {is_positive("total_amount")})
GROUP BY ALL
"""

BRONZE_APPEND_MERGE = """
SELECT delivered_on, count(*) AS row_count, count(DISTINCT order_id) AS distinct_order_ids
FROM (SELECT * FROM raw_orders WHERE delivered_on <= DATE '2024-09-30'
      UNION ALL SELECT * FROM raw_orders WHERE delivered_on >= DATE '2024-09-01')
GROUP BY delivered_on
"""

BRONZE_CLEANUP_MERGE = f"""
SELECT * FROM raw_orders
WHERE delivered_on >= DATE '2024-07-01' OR ({is_positive("total_amount")} AND status IS DISTINCT FROM 'cancelled')
"""

ORDERS_SCHEMA_EVOLUTION = """
SELECT order_id, customer_id, order_date, total_amount AS amount, status,
       CASE WHEN r.delivered_on >= DATE '2024-07-01' THEN created_at END AS created_at,
       CASE WHEN r.delivered_on >= DATE '2024-07-01' THEN r.delivered_on END AS delivered_on
FROM raw_orders r
"""

BRANCH_SCHEMA_MERGE = """
SELECT order_id, customer_id, order_date, total_amount AS amount, status AS order_status,
       CASE WHEN r.delivered_on BETWEEN DATE '2024-07-01' AND DATE '2024-09-30' THEN created_at END AS created_at,
       CASE WHEN r.delivered_on > DATE '2024-09-30' THEN r.delivered_on END AS delivered_on
FROM raw_orders r
"""
