"""Shared DuckDB SQL fragments for the medallion layers, CSV parsing, user validation and versioning.

They are written for clarity, not for speed, and share no logic with the Spark jobs.
"""

RUN_TIME = "TIMESTAMP '2025-01-01 00:00:00'"

# Code points with the Unicode White_Space property.
WHITESPACE_PATTERN = r"[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def is_nan(number: str) -> str:
    """Test for NaN via a string cast, as DuckDB folds ``isnan`` to false using Parquet statistics, which omit NaN."""
    return f"ends_with({number}::VARCHAR, 'nan')"


def is_positive(number: str) -> str:
    return f"({number} > 0 AND NOT {is_nan(number)})"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def remove_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '{WHITESPACE_PATTERN}', '', 'g')"


def parse_integer(text: str, signs: str = "+-") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[{signs}]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def parse_double(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"


def parse_boolean(text: str) -> str:
    pattern = "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN lower({text}) = 'true' END"


def parse_timestamp(
    text: str, separator: str = "T", fraction: str = r"(\.[0-9]{1,6})?"
) -> str:
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}"
        + separator
        + "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        + fraction
    )
    is_valid = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS TIMESTAMP) END"


def silver_orders(condition: str = "true") -> str:
    """Return a subquery that builds silver orders from the ``orders_bronze`` rows matching ``condition``."""
    status = trim_whitespace("lower(status)")
    return f"""(
    SELECT order_id, customer_id, order_date, total_amount, {status} AS status,
           year(order_date)::INT AS year, month(order_date)::INT AS month, quarter(order_date)::INT AS quarter,
           ({status} = 'completed')::INT AS is_completed
    FROM (SELECT * FROM orders_bronze WHERE {condition}
          QUALIFY row_number() OVER (
              PARTITION BY order_id ORDER BY created_at DESC, customer_id, order_date, total_amount, status) = 1)
    WHERE {is_positive("total_amount")})"""


LAYER_CTES = rf"""
orders_bronze AS (SELECT * FROM raw_orders WHERE COLUMNS(*) IS NOT NULL),
customers_bronze AS (SELECT * FROM raw_customers WHERE COLUMNS(*) IS NOT NULL),
orders_silver AS {silver_orders()},
customers_silver AS (
    SELECT customer_id, name, lower(email) AS email, signup_date, is_active,
           regexp_extract(email, '@([^\n]+)$', 1) AS email_domain
    FROM (SELECT * FROM customers_bronze
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC, name, email, is_active) = 1)
    WHERE regexp_matches(email, '@[^\n]+$')),
order_analytics AS (
    SELECT year, month, quarter, status, count(*)::INT AS total_orders, sum(total_amount) AS total_revenue,
           avg(total_amount) AS avg_order_value
    FROM orders_silver GROUP BY ALL),
customer_analytics AS (
    SELECT customer_id, name AS customer_name, count(*)::INT AS total_orders, sum(total_amount) AS total_spent,
           avg(total_amount) AS avg_order_value
    FROM orders_silver JOIN customers_silver USING (customer_id) GROUP BY ALL)"""


def csv_fields(table: str) -> str:
    """Return a subquery that parses each CSV line in ``table`` into a field list ``f`` (null if malformed)."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(line, '(?:{field_pattern})(?:,(?:{field_pattern}))*') THEN list_transform(
        regexp_extract_all(line || ',', '({field_pattern}),', 1),
        lambda v: CASE WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) END AS f
    FROM {table})"""


def email_is_valid(email: str) -> str:
    domain = f"split_part({email}, '@', 2)"
    return f"(len(string_split({email}, '@')) = 2 AND NOT starts_with({email}, '@') AND contains({domain}[2:-2], '.'))"


USER_CTES = f"""
prepared AS (
    SELECT row_id, upload, {parse_integer(trim_whitespace("user_id"))} AS user_id, {remove_whitespace("lower(email)")} AS email,
           {parse_integer(trim_whitespace("age"))} AS age, coalesce({parse_timestamp("created_at", " ", "")}, {RUN_TIME}) AS created_at
    FROM raw_users),
judged AS (
    SELECT *, coalesce(
        user_id IS NOT NULL AND length(email) <= 255 AND {email_is_valid("email")}
        AND (age IS NULL OR age BETWEEN 0 AND 120)
        AND row_id = min(row_id) OVER (PARTITION BY user_id) AND row_id = min(row_id) OVER (PARTITION BY email)
        AND user_id NOT IN (SELECT user_id FROM stored_users) AND email NOT IN (SELECT email FROM stored_users),
        false) AS is_valid
    FROM prepared)"""

# For each head commit, compute its parent chain (with each commit's depth) and all of its ancestors.
COMMIT_GRAPH_CTES = """
walk(head, commit_id, depth, seen) AS (
    SELECT commit_id, commit_id, 0, [commit_id] FROM catalog_commits
    UNION ALL
    SELECT w.head, p.commit_id, w.depth + 1, list_append(w.seen, p.commit_id)
    FROM walk w JOIN catalog_commits c USING (commit_id) JOIN catalog_commits p ON p.commit_id = c.parent_id
    WHERE NOT list_contains(w.seen, p.commit_id)),
chains AS (SELECT head, commit_id, depth FROM walk),
links AS (
    SELECT c.commit_id AS child, p.commit_id AS parent
    FROM catalog_commits c JOIN catalog_commits p ON p.commit_id IN (c.parent_id, c.merged_id)),
ancestors(head, commit_id) AS (
    SELECT commit_id, commit_id FROM catalog_commits WHERE commit_id IN (SELECT commit_id FROM catalog_refs)
    UNION
    SELECT head, parent FROM ancestors JOIN links ON child = commit_id)"""


def ref(name: str) -> str:
    return f"(SELECT commit_id FROM catalog_refs WHERE ref_name = '{name}')"


def state(entity: str, head: str) -> str:
    """Return a subquery for the ``order`` or ``customer`` snapshot as of commit ``head``."""
    return f"""(
    SELECT * EXCLUDE (commit_id, is_delete) FROM (
        SELECT v.* FROM {entity}_versions v JOIN chains USING (commit_id) WHERE head = {head}
        QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY depth) = 1)
    WHERE NOT is_delete)"""
