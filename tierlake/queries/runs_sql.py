"""DuckDB reference SQL for the scheduled runs. Each run is fully recomputed, and the results are diffed."""

from tierlake.queries.common_sql import (
    LAYER_CTES,
    is_positive,
    silver_orders,
    trim_whitespace,
)
from tierlake.queries.ingestion_sql import BRONZE_ORDERS_INGEST

_RUN_CUTOFFS = ("2024-01-01", "2024-07-01", "2024-12-01", "9999-12-31")


def _union_runs(query: str, cutoffs: tuple[str, ...] = _RUN_CUTOFFS) -> str:
    """Union ``query`` over the layers built from the deliveries before each cutoff, adding the run number."""

    def build_layer_ctes(cutoff: str) -> str:
        return LAYER_CTES.replace(
            "COLUMNS(*) IS NOT NULL",
            f"COLUMNS(*) IS NOT NULL AND delivered_on < DATE '{cutoff}'",
        )

    return " UNION ALL ".join(
        f"(WITH {build_layer_ctes(cutoff)} SELECT {run_no} AS run_no, * FROM ({query}))"
        for run_no, cutoff in enumerate(cutoffs, 1)
    )


_GOLD_TOTALS = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, count(*) AS gold_orders, coalesce(sum(total_amount), 0) AS gold_revenue
        FROM {silver_orders(f"delivered_on < DATE '{cutoff}'")}"""
    for run_no, cutoff in enumerate(("2024-12-01", "2024-12-16", "9999-12-31"), 1)
)

MEDALLION_AUDITED_DAILY_RUN = f"""
WITH measured AS (
    SELECT delivered_on, count(*) - count(order_id) AS a, count(*) - count(customer_id) AS b,
           count(*) - count(total_amount) AS c, count(*) - count(DISTINCT [order_id]) AS d
    FROM raw_orders GROUP BY 1),
judged AS (
    SELECT delivered_on, 1 + (delivered_on >= '2024-12-01')::INT + (delivered_on >= '2024-12-16')::INT AS run_no,
           a + b > 0 AS refused,
           coalesce(a > lag(a) OVER w OR b > lag(b) OVER w OR c > lag(c) OVER w OR d > lag(d) OVER w, false) AS degraded
    FROM measured WINDOW w AS (ORDER BY delivered_on)),
orders_bronze AS (
    SELECT * FROM (SELECT * FROM raw_orders WHERE COLUMNS(*) IS NOT NULL)
    WHERE delivered_on IN (SELECT delivered_on FROM judged WHERE NOT refused)),
loaded AS (SELECT delivered_on, count(*) AS n FROM orders_bronze GROUP BY 1)
SELECT delivered_on, run_no, refused, degraded, coalesce(n, 0) AS bronze_rows, gold_orders, gold_revenue
FROM judged JOIN ({_GOLD_TOTALS}) USING (run_no) LEFT JOIN loaded USING (delivered_on)
"""

_ORDER_VALUES_STRUCT = "{'customer_id': customer_id, 'order_date': order_date, 'total_amount': total_amount, 'status': status}"

MEDALLION_DELIVERY_WITHDRAWAL = f"""
WITH {LAYER_CTES},
old AS (SELECT order_id, {_ORDER_VALUES_STRUCT} AS was FROM orders_silver),
new AS (
    SELECT order_id, {_ORDER_VALUES_STRUCT} AS now
    FROM {silver_orders("delivered_on NOT BETWEEN '2024-11-29' AND '2024-12-02'")})
SELECT order_id, CASE WHEN now IS NULL THEN 'remove' WHEN was IS NULL THEN 'restore' ELSE 'revert' END AS action,
       unnest(coalesce(now, was))
FROM old FULL JOIN new USING (order_id) WHERE was IS DISTINCT FROM now
"""

GOLD_SOURCE_LINEAGE = f"""
WITH loaded AS ({BRONZE_ORDERS_INGEST.replace("SELECT f[1] AS order_id,", "SELECT file_name, f[1] AS order_id,")}),
newest AS (
    SELECT * FROM loaded QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY created_at DESC, customer_id, order_date, total_amount, status, file_name) = 1)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, {trim_whitespace("lower(status)")} AS status, file_name,
       count(*) AS total_orders, sum(total_amount) AS total_revenue
FROM newest WHERE {is_positive("total_amount")} GROUP BY ALL
"""

# Serialize every row of the six tables as a text key, plus the values for silver. Each bronze row gets a unique key.
_ALL_ROWS = f"""
SELECT 'orders_silver' AS table_name, order_id AS key, to_json({_ORDER_VALUES_STRUCT})::VARCHAR AS row FROM orders_silver
UNION ALL SELECT 'customers_silver', customer_id, to_json([name, email, signup_date::VARCHAR, is_active::VARCHAR,
                                                           email_domain])::VARCHAR FROM customers_silver
UNION ALL SELECT 'order_analytics', concat_ws('/', year, month, status), '' FROM order_analytics
UNION ALL SELECT 'customer_analytics', customer_id, '' FROM customer_analytics
UNION ALL SELECT 'orders_bronze', (row_number() OVER ())::VARCHAR, '' FROM orders_bronze
UNION ALL SELECT 'customers_bronze', (row_number() OVER ())::VARCHAR, '' FROM customers_bronze"""

_RUN_DIFF_CTES = f"""
versions AS ({_union_runs(_ALL_ROWS)}),
compared AS (
    SELECT run_no, table_name, key, old.row AS was, new.row AS now
    FROM (SELECT * REPLACE (run_no + 1 AS run_no) FROM versions WHERE run_no < {len(_RUN_CUTOFFS)}) old
    FULL JOIN versions new USING (run_no, table_name, key))"""

WAREHOUSE_RUN_HISTORY = f"""
WITH {_RUN_DIFF_CTES},
runs AS (SELECT unnest(range(1, {len(_RUN_CUTOFFS) + 1}))::INT AS run_no),
every_table AS (
    SELECT run_no, unnest(['orders_bronze', 'customers_bronze', 'orders_silver', 'customers_silver',
                           'order_analytics', 'customer_analytics']) AS table_name FROM runs)
SELECT run_no, table_name, count(now) AS row_count, count(now) FILTER (was IS NULL) AS inserted,
       CASE WHEN ends_with(table_name, 'silver') THEN count(*) FILTER (was <> now) END AS updated,
       count(was) FILTER (now IS NULL) AS deleted
FROM every_table LEFT JOIN compared USING (run_no, table_name) GROUP BY run_no, table_name
"""

SILVER_ROW_BLAME = f"""
WITH {_RUN_DIFF_CTES},
orders AS (SELECT * FROM compared WHERE table_name = 'orders_silver' AND now IS NOT NULL)
SELECT key AS order_id, max(run_no) AS last_run_no, min(run_no) AS first_run_no, count(*) AS change_count,
       arg_max(CASE WHEN was IS NULL THEN 'insert' ELSE 'update' END, run_no) AS last_change
FROM orders WHERE was IS DISTINCT FROM now AND key IN (SELECT key FROM orders WHERE run_no = {len(_RUN_CUTOFFS)})
GROUP BY key
"""
