"""DuckDB reference SQL for the ingestion queries."""

from tierlake.queries.common_sql import (
    parse_boolean,
    csv_fields,
    parse_double,
    parse_integer,
    parse_timestamp,
)

_ORDER_HEADER = "order_id,customer_id,order_date,total_amount,status,created_at"
_CUSTOMER_HEADER = "customer_id,name,email,signup_date,is_active"

_ORDER_RECORDS_CTE = f"""
records AS (
    SELECT *, CASE
        WHEN file_name NOT IN (SELECT file_name FROM order_csv_lines WHERE line_no = 1 AND line = '{_ORDER_HEADER}')
            THEN 'header'
        WHEN f IS NULL THEN 'quotes'
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN list_contains(f, '') THEN 'empty_field'
        WHEN {parse_timestamp("f[3]")} IS NULL OR {parse_timestamp("f[6]")} IS NULL THEN 'time'
        WHEN {parse_double("f[4]")} IS NULL THEN 'amount' END AS reason
    FROM {csv_fields("order_csv_lines")} WHERE line_no <> 1)"""

BRONZE_ORDERS_INGEST = f"""
WITH {_ORDER_RECORDS_CTE}
SELECT f[1] AS order_id, f[2] AS customer_id, {parse_timestamp("f[3]")} AS order_date, {parse_double("f[4]")} AS total_amount,
       f[5] AS status, {parse_timestamp("f[6]")} AS created_at
FROM records WHERE file_name NOT IN (SELECT file_name FROM records WHERE reason IS NOT NULL)
"""

BRONZE_CUSTOMERS_INGEST = f"""
WITH records AS (
    SELECT file_name, f, f[1] AS customer_id, f[2] AS name, f[3] AS email, {parse_timestamp("f[4]")} AS signup_date,
           {parse_boolean("f[5]")} AS is_active
    FROM {csv_fields("customer_csv_lines")} WHERE line_no <> 1)
SELECT * EXCLUDE (file_name, f) FROM records
WHERE file_name IN (SELECT file_name FROM customer_csv_lines WHERE line_no = 1 AND line = '{_CUSTOMER_HEADER}')
  AND file_name NOT IN (
      SELECT file_name FROM records
      WHERE f IS NULL OR len(f) <> 5 OR list_contains(f, '') OR signup_date IS NULL OR is_active IS NULL)
"""

ORDER_CSV_QUARANTINE = f"""
WITH {_ORDER_RECORDS_CTE} SELECT file_name, line_no, line, reason FROM records WHERE reason IS NOT NULL
"""

CUSTOMERS_JSON_INGEST = f"""
WITH objects AS (SELECT file_name, line_no, TRY_CAST(line AS JSON) AS j FROM customer_json_lines)
SELECT file_name, line_no, j ->> '$.customer_id' AS customer_id, j ->> '$.name' AS name, j ->> '$.email' AS email,
       {parse_timestamp("(j ->> '$.signup_date')", fraction="")} AS signup_date, (j ->> '$.is_active') = 'true' AS is_active
FROM objects
WHERE json_type(j, ['$.customer_id', '$.name', '$.email', '$.signup_date', '$.is_active'])
        = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR', 'BOOLEAN']
  AND signup_date IS NOT NULL
"""

BRONZE_APPEND_REQUIRED_FIELDS = f"""
SELECT *, concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _ORDER_HEADER.split(","))})
    AS missing_fields
FROM raw_orders WHERE missing_fields <> ''
"""


def _csv_column_values(table: str) -> str:
    """Build a subquery that unpivots CSV files to one row per value, with at least one row per header field."""
    return f"""(
    WITH lines AS {csv_fields(table)},
    header AS (
        SELECT file_name, len(f) AS width, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS column_name
        FROM lines WHERE line_no = 1)
    SELECT h.file_name, field_no, column_name, nullif(l.f[field_no], '') AS value
    FROM header h LEFT JOIN lines l ON l.file_name = h.file_name AND l.line_no <> 1 AND len(l.f) = width)"""


CSV_TYPE_INFERENCE = f"""
SELECT source, file_name, field_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count({parse_integer("value", "-")}) THEN 'bigint'
            WHEN count(value) = count({parse_double("value")}) THEN 'double'
            WHEN count(value) = count({parse_boolean("value")}) THEN 'boolean'
            WHEN count(value) = count({parse_timestamp("value")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM (SELECT 'orders' AS source, * FROM {_csv_column_values("order_csv_lines")}
      UNION ALL SELECT 'customers', * FROM {_csv_column_values("customer_csv_lines")})
GROUP BY source, file_name, field_no, column_name
"""

CSV_SCHEMA_CHECK = f"""
WITH found AS (
    SELECT file_name, column_name, field_no, count(value) - CASE
        WHEN column_name IN ('order_date', 'created_at') THEN count({parse_timestamp("value")})
        WHEN column_name = 'total_amount' THEN count({parse_double("value")})
        ELSE count(value) END AS misfits
    FROM {_csv_column_values("order_csv_lines")} GROUP BY file_name, column_name, field_no
    QUALIFY field_no = min(field_no) OVER (PARTITION BY file_name, column_name)),
expected AS (
    SELECT file_name, unnest(string_split('{_ORDER_HEADER}', ',')) AS column_name
    FROM (SELECT DISTINCT file_name FROM order_csv_lines))
SELECT *, coalesce(misfits = 0, false) AS passed FROM expected LEFT JOIN found USING (file_name, column_name)
"""

ORDERS_CSV_EXPORT = "SELECT * FROM raw_orders"
