"""DuckDB reference SQL for the medallion layer queries."""

from tierlake.queries.common_sql import LAYER_CTES, RUN_TIME, is_positive, silver_orders

SILVER_ORDERS_BUILD = (
    f"WITH {LAYER_CTES} SELECT *, {RUN_TIME} AS processed_at FROM orders_silver"
)

SILVER_CUSTOMERS_BUILD = (
    f"WITH {LAYER_CTES} SELECT *, {RUN_TIME} AS processed_at FROM customers_silver"
)

GOLD_ORDER_ANALYTICS = (
    f"WITH {LAYER_CTES} SELECT *, {RUN_TIME} AS created_at FROM order_analytics"
)

GOLD_CUSTOMER_ANALYTICS = (
    f"WITH {LAYER_CTES} SELECT *, {RUN_TIME} AS created_at FROM customer_analytics"
)

GOLD_EMAIL_DOMAIN_ANALYTICS = f"""
WITH {LAYER_CTES}
SELECT lower(email_domain) AS email_domain, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (is_active) AS active_customers, count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0) AS total_spent
FROM customers_silver LEFT JOIN orders_silver USING (customer_id) GROUP BY 1
"""

GOLD_QUARTERLY_COMPLETION = f"""
WITH {LAYER_CTES}
SELECT year, quarter, count(*) AS total_orders, count(DISTINCT customer_id) AS distinct_customers,
       sum(is_completed)::BIGINT AS completed_orders,
       coalesce(sum(total_amount) FILTER (is_completed = 1), 0) AS completed_revenue,
       avg(is_completed) AS completion_rate
FROM orders_silver GROUP BY ALL
"""

GOLD_JOIN_LEFTOVERS = f"""
WITH {LAYER_CTES}
SELECT customer_id, 'no_orders' AS reason, 0::BIGINT AS total_orders, 0::DOUBLE AS total_spent
FROM customers_silver ANTI JOIN orders_silver USING (customer_id)
UNION ALL
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'customer_rejected'
            ELSE 'customer_unknown' END,
       count(*), sum(total_amount)
FROM orders_silver ANTI JOIN customers_silver USING (customer_id) GROUP BY customer_id
"""

LAYER_RECONCILIATION = f"""
WITH {LAYER_CTES},
fates AS (
    SELECT delivered_on, 'missing_field' AS fate FROM (SELECT * FROM raw_orders EXCEPT ALL SELECT * FROM orders_bronze)
    UNION ALL
    SELECT delivered_on, CASE
        WHEN row_number() OVER (PARTITION BY order_id
            ORDER BY created_at DESC, customer_id, order_date, total_amount, status, delivered_on) > 1 THEN 'superseded'
        WHEN NOT {is_positive("total_amount")} THEN 'bad_amount'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers_silver) THEN 'no_customer'
        ELSE 'in_gold' END
    FROM orders_bronze)
SELECT date_trunc('month', delivered_on)::DATE AS delivery_month, fate, count(*) AS row_count FROM fates GROUP BY ALL
"""

LAYER_SMOKE_TESTS = f"""
WITH {LAYER_CTES}
SELECT unnest(['bronze', 'silver', 'gold']) || '_tables_exist' AS test_name, 2::BIGINT AS observed, true AS passed
UNION ALL SELECT 'bronze_has_data', count(*), count(*) > 0 FROM orders_bronze
UNION ALL SELECT 'data_quality', count(*), true FROM orders_silver
"""

LAYER_TABLE_STATS = f"""
WITH {LAYER_CTES}
SELECT 'bronze' AS branch, 'orders_bronze' AS table_name, true AS readable, 2 * count(*) AS row_count FROM orders_bronze
UNION ALL SELECT 'bronze', 'customers_bronze', true, 2 * count(*) FROM customers_bronze
UNION ALL SELECT 'silver', 'orders_silver', true, count(*) FROM orders_silver
UNION ALL SELECT 'silver', 'customers_silver', true, count(*) FROM customers_silver
UNION ALL SELECT 'gold', 'order_analytics', true, count(*) FROM order_analytics
UNION ALL SELECT 'gold', 'customer_analytics', true, count(*) FROM customer_analytics
UNION ALL SELECT 'main', 'orders_silver', false, NULL
"""

MEDALLION_DAILY_INCREMENT = f"""
WITH {LAYER_CTES},
runs AS (
    SELECT 1 AS run_no, * FROM {silver_orders("delivered_on < DATE '2024-12-30'")}
    UNION ALL SELECT 2, * FROM {silver_orders("delivered_on <= DATE '2024-12-30'")}
    UNION ALL SELECT 3, * FROM orders_silver)
SELECT run_no, year, month, status, count(*)::INT AS total_orders, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM runs GROUP BY ALL
"""

GOLD_CUSTOMER_INCREMENT = f"WITH {LAYER_CTES} SELECT * FROM customer_analytics"

GOLD_RESTATEMENTS = f"""
WITH {LAYER_CTES},
versions AS (
    SELECT true AS was_reported, * FROM {silver_orders("delivered_on < DATE '2024-07-01'")}
    UNION ALL SELECT false, * FROM orders_silver)
SELECT year, month, status,
       count(*) FILTER (was_reported)::INT AS reported_orders,
       coalesce(sum(total_amount) FILTER (was_reported), 0) AS reported_revenue,
       count(*) FILTER (NOT was_reported)::INT AS current_orders,
       coalesce(sum(total_amount) FILTER (NOT was_reported), 0) AS current_revenue
FROM versions WHERE order_date < TIMESTAMP '2024-07-01' GROUP BY ALL
"""

SILVER_ORDERS_UPSERT = f"""
WITH {LAYER_CTES},
old AS (SELECT order_id, customer_id, order_date, total_amount, status
        FROM {silver_orders("delivered_on < DATE '2024-12-01'")}),
new AS (SELECT order_id, customer_id, order_date, total_amount, status FROM orders_silver)
SELECT order_id, CASE WHEN order_id IN (SELECT order_id FROM old) THEN 'update' ELSE 'insert' END AS action,
       * EXCLUDE (order_id)
FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT order_id, 'delete', * EXCLUDE (order_id) FROM old ANTI JOIN new USING (order_id)
"""

CUSTOMERS_LATEST_UPSERT = f"""
WITH {LAYER_CTES}
SELECT * EXCLUDE (delivered_on), min(delivered_on) OVER (PARTITION BY customer_id) AS first_delivered_on,
       delivered_on AS last_delivered_on
FROM customers_bronze
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY delivered_on DESC, signup_date DESC, name, email, is_active) = 1
"""

SILVER_MONTH_BACKFILL = f"""
WITH {LAYER_CTES}
SELECT year, month, status, count(*) AS total_orders, sum(total_amount) AS total_revenue
FROM (SELECT * FROM {silver_orders("delivered_on < DATE '2024-07-01'")} WHERE year <> 2024 OR month <> 6
      UNION ALL SELECT * FROM orders_silver WHERE year = 2024 AND month = 6)
GROUP BY ALL
"""

SILVER_PARTITIONED_WRITE = f"""
WITH {LAYER_CTES}
SELECT year, month, count(*) AS row_count, sum(total_amount) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orders_silver GROUP BY ALL
"""

SILVER_FILTERED_SCAN = f"""
WITH {LAYER_CTES} SELECT order_id, total_amount, status FROM orders_silver WHERE year = 2024 AND month = 1
"""

TABLE_PREVIEW = f"""
WITH {LAYER_CTES}
SELECT row_number() OVER (ORDER BY order_id)::INT AS row_no, order_id, customer_id, order_date, total_amount, status,
       count(*) OVER () AS total_records
FROM orders_silver QUALIFY row_no <= 10
"""

ORDERS_PAGE = f"""
WITH {LAYER_CTES}
SELECT order_id, customer_id, order_date, total_amount, status, row_number() OVER (ORDER BY order_id) - 1 AS position
FROM orders_silver ORDER BY order_id LIMIT 100 OFFSET 1000
"""

ORDERS_CHUNK_SLICES = f"""
WITH {LAYER_CTES}
SELECT row_offset, count(*) AS row_count, min(order_id) AS first_order_id, max(order_id) AS last_order_id,
       sum(total_amount) AS total_amount
FROM (SELECT *, (row_number() OVER (ORDER BY order_id) - 1) // 10000 * 10000 AS row_offset FROM orders_silver)
GROUP BY row_offset
"""

GOLD_CUSTOMER_RETENTION = f"""
WITH {LAYER_CTES},
active AS (
    SELECT *, lag(month_no) OVER (PARTITION BY customer_id ORDER BY month_no) AS last_seen
    FROM (SELECT DISTINCT customer_id, year, month, year * 12 + month AS month_no FROM orders_silver))
SELECT year, month, count(*) AS active_customers, count(*) FILTER (last_seen IS NULL) AS new_customers,
       count(*) FILTER (last_seen = month_no - 1) AS retained_customers,
       count(*) FILTER (last_seen < month_no - 1) AS returning_customers,
       (SELECT count(*) FROM active WHERE month_no = own.month_no - 1) - retained_customers AS lost_customers,
       (SELECT count(DISTINCT customer_id) FROM active WHERE month_no <= own.month_no) AS customers_to_date
FROM active own GROUP BY year, month, month_no
"""

GOLD_CUSTOMER_COHORTS = f"""
WITH {LAYER_CTES},
active AS (
    SELECT *, min(month_no) OVER (PARTITION BY customer_id) AS cohort
    FROM (SELECT DISTINCT customer_id, year, month, year * 12 + month AS month_no FROM orders_silver)),
cohorts AS (SELECT year, month, cohort, count(*) AS cohort_customers FROM active WHERE month_no = cohort GROUP BY ALL)
SELECT own.year, own.month, (later.month_no - own.cohort)::INT AS months_later, cohort_customers,
       count(*) FILTER (later.cohort = own.cohort) AS active_customers,
       active_customers / cohort_customers AS active_share
FROM cohorts own JOIN active later ON later.month_no BETWEEN own.cohort AND own.cohort + 12
GROUP BY 1, 2, 3, 4
"""
