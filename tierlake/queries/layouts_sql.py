"""DuckDB reference SQL for the layout queries, using full scans and filters instead of data skipping."""

from tierlake.queries.common_sql import LAYER_CTES, RUN_TIME

SILVER_CLUSTERED_LOOKUPS = f"""
WITH {LAYER_CTES},
stored AS (SELECT order_id, customer_id, order_date, total_amount, status FROM orders_silver)
SELECT 'customer' AS lookup, * FROM stored WHERE customer_id = 'CUST000000003'
UNION ALL SELECT 'date', * FROM stored WHERE order_date::DATE BETWEEN '2024-03-01' AND '2024-03-07'
UNION ALL SELECT 'amount', * FROM stored WHERE total_amount > 1000
UNION ALL SELECT 'order', * FROM stored WHERE order_id IN ('ORD0010000100', 'ORD0010001900')
UNION ALL SELECT 'all', * FROM stored
"""

GOLD_CUSTOMER_BUCKETED = (
    f"WITH {LAYER_CTES} SELECT *, {RUN_TIME} AS created_at FROM customer_analytics"
)

# The metrics are the same whether the buckets are built in one load or incrementally.
GOLD_CUSTOMER_REBUCKETED = GOLD_CUSTOMER_BUCKETED
