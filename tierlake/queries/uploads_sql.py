"""DuckDB reference SQL for the user upload queries."""

from tierlake.queries.common_sql import (
    USER_CTES,
    email_is_valid,
    parse_integer,
    remove_whitespace,
    trim_whitespace,
    parse_timestamp,
)

USERS_PREPROCESS = f"WITH {USER_CTES} SELECT * FROM prepared"


def _is_blank(column: str) -> str:
    return f"coalesce({trim_whitespace(column)} = '', true)"


_CONSTRAINTS = {
    "user_id_null": _is_blank("user_id"),
    "user_id_type": f"NOT {_is_blank('user_id')} AND id IS NULL",
    "age_type": f"NOT {_is_blank('age')} AND {parse_integer(trim_whitespace('age'))} IS NULL",
    "user_id_repeated": "id IS NOT NULL AND row_id > first_row_id",
    "email_null": _is_blank("email"),
    "email_length": f"length({remove_whitespace('email')}) > 255",
    "created_at_type": f"NOT {_is_blank('created_at')} AND {parse_timestamp('created_at', ' ', '')} IS NULL",
}

USERS_CONSTRAINT_CHECK = f"""
WITH numbered AS (
    SELECT *, min(row_id) OVER (PARTITION BY id) AS first_row_id
    FROM (SELECT *, {parse_integer(trim_whitespace("user_id"))} AS id FROM raw_users))
""" + " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS violation, upload FROM numbered WHERE {condition}"
    for name, condition in _CONSTRAINTS.items()
)

USERS_EMAIL_VALIDATION = f"""
WITH {USER_CTES}
SELECT row_id, upload, email, 'Invalid email format' AS error_message FROM prepared WHERE NOT {email_is_valid("email")}
"""

USERS_AGE_VALIDATION = f"""
WITH {USER_CTES}
SELECT row_id, 'range' AS rule_name, age, 'Age must be between 0 and 120' AS error_message
FROM prepared WHERE age NOT BETWEEN 0 AND 120
UNION ALL
SELECT row_id, 'expression', age, 'age > 0 and age < 120' FROM prepared WHERE NOT (age > 0 AND age < 120)
"""

USERS_DUPLICATE_CHECK = f"""
WITH {USER_CTES}
SELECT row_id, email, min(row_id) OVER (PARTITION BY email) AS first_row_id,
       email IN (SELECT email FROM stored_users) AS in_destination, 'Email already exists' AS error_message
FROM prepared WHERE email <> '' QUALIFY row_id > first_row_id OR in_destination
"""

USERS_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {USER_CTES},
links AS (
    SELECT row_id AS a, min(row_id) OVER (PARTITION BY user_id) AS b FROM prepared WHERE user_id IS NOT NULL
    UNION SELECT row_id, min(row_id) OVER (PARTITION BY email) FROM prepared WHERE email <> ''),
edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached(start, row_id) AS (
    SELECT row_id, row_id FROM prepared WHERE row_id NOT IN (SELECT a FROM edges WHERE b < a)
    UNION SELECT start, b FROM reached JOIN edges ON a = row_id)
SELECT row_id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY row_id
"""

USERS_PASS_RATE = f"""
WITH {USER_CTES}
SELECT upload, count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows, valid_rows / total_rows AS pass_rate,
       valid_rows * 100 >= total_rows * 95 AS passed
FROM judged GROUP BY upload
"""

_ERROR_CONDITIONS = {
    "user_id is required": _is_blank("raw_id"),
    "user_id is not a valid integer": f"NOT {_is_blank('raw_id')} AND user_id IS NULL",
    "email is required": _is_blank("email"),
    "email has more than 255 characters": "length(email) > 255",
    "Invalid email format": f"NOT {email_is_valid('email')}",
    "Age must be between 0 and 120": "age NOT BETWEEN 0 AND 120",
    "age exceeds 32 bits": "age NOT BETWEEN -2147483648 AND 2147483647",
    "user_id already exists": "user_id IS NOT NULL AND (row_id > first_id OR user_id IN (FROM stored_ids))",
    "Email already exists": "email <> '' AND (row_id > first_email OR email IN (FROM stored_emails))",
}
_ERROR_ROWS = " UNION ALL ".join(
    f"SELECT row_id, upload, '{message}' AS error_message FROM numbered WHERE {condition}"
    for message, condition in _ERROR_CONDITIONS.items()
)

USERS_ERROR_REPORT = f"""
WITH {USER_CTES},
stored_ids AS (SELECT user_id FROM stored_users),
stored_emails AS (SELECT email FROM stored_users),
numbered AS (
    SELECT *, min(row_id) OVER (PARTITION BY user_id) AS first_id, min(row_id) OVER (PARTITION BY email) AS first_email
    FROM prepared JOIN (SELECT row_id, user_id AS raw_id FROM raw_users) USING (row_id))
SELECT upload, error_message, count(*) AS row_count, count(*) FILTER (errors = 1) AS sole_error_rows
FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS errors FROM ({_ERROR_ROWS}))
GROUP BY ALL
"""

USERS_SPEC_INGEST = f"""
WITH {USER_CTES}
SELECT * FROM stored_users
UNION ALL
SELECT user_id, email, age::INT, created_at FROM judged
WHERE is_valid
  AND upload IN (SELECT upload FROM judged GROUP BY upload HAVING sum(is_valid::INT) * 100 >= count(*) * 95)
"""
