"""DuckDB reference SQL for the history queries."""

from tierlake.queries.common_sql import COMMIT_GRAPH_CTES, is_positive, ref, state

_ORDER_VALUE_COLUMNS = ("customer_id", "order_date", "total_amount", "status")
_VALUE_COLUMNS = {
    "order": _ORDER_VALUE_COLUMNS,
    "customer": ("name", "email", "signup_date", "is_active"),
}


def _row(entity: str) -> str:
    return f"struct_pack({', '.join(_VALUE_COLUMNS[entity])})"


def _join_snapshots(entity: str, **heads: str) -> str:
    """Build a full outer join of snapshots by key, with one struct per head (null if the key is absent)."""
    snapshots = [
        f"(SELECT {entity}_id, {_row(entity)} AS {name} FROM {state(entity, head)})"
        for name, head in heads.items()
    ]
    return f"(SELECT * FROM {snapshots[0]} {' '.join(f'FULL JOIN {snapshot} USING ({entity}_id)' for snapshot in snapshots[1:])})"


def _change(old: str, new: str) -> str:
    return f"CASE WHEN {old} IS NULL THEN 'insert' WHEN {new} IS NULL THEN 'delete' ELSE 'update' END"


def _changes_on_main(entity: str) -> str:
    return f"""(
    SELECT {entity}_id, commit_id, depth, CASE WHEN NOT is_delete THEN {_row(entity)} END AS r
    FROM {entity}_versions JOIN chains USING (commit_id) WHERE head = {ref("main")}
    QUALIFY r IS DISTINCT FROM lag(r) OVER (PARTITION BY {entity}_id ORDER BY depth DESC))"""


def _merge_base(left: str, right: str) -> str:
    return f"""(
    SELECT commit_id FROM catalog_commits
    WHERE commit_id IN (SELECT commit_id FROM ancestors WHERE head = {left})
      AND commit_id IN (SELECT commit_id FROM ancestors WHERE head = {right})
    ORDER BY committed_at DESC, commit_id DESC LIMIT 1)"""


_MERGE_CTES = f"""
sides AS {_join_snapshots("order", base=_merge_base(ref("main"), ref("dev")), main=ref("main"), dev=ref("dev"))},
merged AS (SELECT *, CASE WHEN dev IS DISTINCT FROM base THEN dev ELSE main END AS taken FROM sides)"""

TIME_TRAVEL_BY_TAG = (
    f"WITH RECURSIVE {COMMIT_GRAPH_CTES} SELECT * FROM {state('order', ref('v2'))}"
)

TIME_TRAVEL_BY_TIME = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES},
chosen AS (
    SELECT arg_min(commit_id, depth) AS id FROM chains JOIN catalog_commits USING (commit_id)
    WHERE head = {ref("main")} AND committed_at <= TIMESTAMP '2024-08-15 12:00:00')
SELECT *, (SELECT id FROM chosen) AS as_of_commit_id FROM {state("customer", "(SELECT id FROM chosen)")}
"""

CUSTOMER_ANALYTICS_AT_TAG = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT customer_id, name AS customer_name, count(*)::INT AS total_orders, sum(total_amount) AS total_spent,
       avg(total_amount) AS avg_order_value
FROM {state("order", ref("v3"))} JOIN {state("customer", ref("v3"))} USING (customer_id)
WHERE {is_positive("total_amount")} GROUP BY ALL
"""

VERSION_DIFF = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT order_id, {_change("a", "b")} AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _ORDER_VALUE_COLUMNS)}
       ) END AS changed_columns,
       {", ".join(f"a.{c} AS old_{c}, b.{c} AS new_{c}" for c in _ORDER_VALUE_COLUMNS)}
FROM {_join_snapshots("order", a=ref("v3"), b=ref("main"))} WHERE a IS DISTINCT FROM b
"""

COMMIT_CHANGE_HISTORY = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES},
entries AS (SELECT commit_id, order_id, CASE WHEN NOT is_delete THEN {_row("order")} END AS r FROM order_versions),
before AS (
    SELECT e.commit_id, e.order_id, p.r AS was
    FROM entries e JOIN catalog_commits c USING (commit_id) JOIN entries p USING (order_id)
    JOIN chains k ON k.head = c.parent_id AND k.commit_id = p.commit_id
    QUALIFY row_number() OVER (PARTITION BY e.commit_id, e.order_id ORDER BY k.depth) = 1),
judged AS (
    SELECT commit_id, CASE WHEN r IS NOT DISTINCT FROM was THEN 'none' ELSE {_change("was", "r")} END AS kind
    FROM entries LEFT JOIN before USING (commit_id, order_id))
SELECT commit_id, committed_at, author, message, count(*) FILTER (kind = 'insert') AS inserted,
       count(*) FILTER (kind = 'update') AS updated, count(*) FILTER (kind = 'delete') AS deleted,
       count(*) FILTER (kind = 'none') AS unchanged
FROM catalog_commits LEFT JOIN judged USING (commit_id) GROUP BY ALL
"""

ROW_BLAME = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT order_id, commit_id, author, committed_at, count(r) OVER (PARTITION BY order_id) AS change_count
FROM {_changes_on_main("order")} JOIN catalog_commits USING (commit_id)
QUALIFY depth = min(depth) OVER (PARTITION BY order_id) AND r IS NOT NULL
"""

CUSTOMER_ROW_HISTORY = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT customer_id, commit_id AS from_commit_id, lead(commit_id) OVER w AS to_commit_id, committed_at AS valid_from,
       lead(committed_at) OVER w AS valid_to, r.name, r.email, r.signup_date, r.is_active
FROM {_changes_on_main("customer")} JOIN catalog_commits USING (commit_id)
WINDOW w AS (PARTITION BY customer_id ORDER BY depth DESC) QUALIFY r IS NOT NULL
"""

QUALITY_BY_COMMIT = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES},
main AS (
    SELECT commit_id, row_number() OVER (ORDER BY depth DESC)::INT AS commit_no FROM chains WHERE head = {ref("main")}),
spans AS (
    SELECT *, lead(commit_no) OVER (PARTITION BY order_id ORDER BY commit_no) AS until
    FROM order_versions JOIN main USING (commit_id) QUALIFY NOT is_delete),
measured AS (
    SELECT m.commit_id, m.commit_no, count(order_id) AS row_count,
           count(order_id) FILTER (customer_id IS NULL OR order_date IS NULL OR status IS NULL
               OR total_amount IS NULL OR NOT {is_positive("total_amount")}) AS bad_rows
    FROM main m LEFT JOIN spans s ON s.commit_no <= m.commit_no AND m.commit_no < coalesce(until, m.commit_no + 1)
    GROUP BY ALL)
SELECT *, bad_rows > lag(bad_rows, 1, 0) OVER (ORDER BY commit_no) AS is_regression FROM measured
"""


def _row_counts_by_ref(entity: str) -> str:
    return f"""
SELECT ref_name, '{entity}s' AS table_name, ref_type, commit_id, coalesce(n, 0) AS row_count
FROM catalog_refs LEFT JOIN (
    SELECT head, count(*) AS n FROM (
        SELECT head, arg_min(is_delete, depth) AS is_delete FROM {entity}_versions JOIN chains USING (commit_id)
        WHERE head IN (SELECT commit_id FROM catalog_refs) GROUP BY head, {entity}_id)
    WHERE NOT is_delete GROUP BY head) ON head = commit_id"""


BRANCH_TABLE_STATS = f"WITH RECURSIVE {COMMIT_GRAPH_CTES} {_row_counts_by_ref('order')} UNION ALL {_row_counts_by_ref('customer')}"

BRANCH_AHEAD_BEHIND = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES},
sides AS (
    SELECT ref_name, c.commit_id, committed_at,
           (SELECT count(*) FROM order_versions v WHERE v.commit_id = c.commit_id) AS n,
           EXISTS (FROM ancestors a WHERE a.head = r.commit_id AND a.commit_id = c.commit_id) AS mine,
           EXISTS (FROM ancestors a WHERE a.head = {ref("main")} AND a.commit_id = c.commit_id) AS mains
    FROM catalog_refs r LEFT JOIN catalog_commits c ON true WHERE ref_type = 'BRANCH')
SELECT ref_name, first(commit_id ORDER BY committed_at DESC, commit_id DESC) FILTER (mine AND mains) AS base_commit_id,
       count(*) FILTER (mine AND NOT mains) AS ahead, count(*) FILTER (mains AND NOT mine) AS behind,
       coalesce(sum(n) FILTER (mine AND NOT mains), 0)::BIGINT AS rows_ahead,
       coalesce(sum(n) FILTER (mains AND NOT mine), 0)::BIGINT AS rows_behind
FROM sides GROUP BY ref_name
"""

UNREACHABLE_VERSION_DATA = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT commit_id, bool_or(source = 0) AS recorded, count(*) FILTER (source = 1) AS order_rows,
       count(*) FILTER (source = 2) AS customer_rows
FROM (SELECT commit_id, 0 AS source FROM catalog_commits UNION ALL SELECT commit_id, 1 FROM order_versions
      UNION ALL SELECT commit_id, 2 FROM customer_versions)
WHERE commit_id NOT IN (SELECT commit_id FROM ancestors) GROUP BY commit_id
"""

BRANCH_REVIEW_METRICS = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, status,
       count(*) FILTER (on_main) AS main_orders, count(*) FILTER (NOT on_main) AS dev_orders,
       coalesce(sum(total_amount) FILTER (on_main), 0) AS main_revenue,
       coalesce(sum(total_amount) FILTER (NOT on_main), 0) AS dev_revenue
FROM (SELECT true AS on_main, * FROM {state("order", ref("main"))}
      UNION ALL SELECT false, * FROM {state("order", ref("dev"))})
WHERE order_date IS NOT NULL AND status IS NOT NULL AND {is_positive("total_amount")} GROUP BY ALL
"""

BRANCH_MERGE = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}, {_MERGE_CTES}
SELECT order_id, {", ".join(f"taken.{c}" for c in _ORDER_VALUE_COLUMNS)},
       CASE WHEN main IS NOT DISTINCT FROM dev THEN 'both'
            WHEN dev IS DISTINCT FROM base THEN 'dev' ELSE 'main' END AS origin
FROM merged WHERE taken IS NOT NULL
"""

BRANCH_MERGE_CONFLICTS = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}, {_MERGE_CTES}
SELECT order_id, {_change("base", "main")} AS main_change, {_change("base", "dev")} AS dev_change
FROM sides WHERE base IS DISTINCT FROM main AND base IS DISTINCT FROM dev AND main IS DISTINCT FROM dev
"""

_AUDIT_CONDITIONS = {
    "row_count": "true",
    "null_customer_id": "{0}.customer_id IS NULL",
    "null_total_amount": "{0}.total_amount IS NULL",
    "bad_amount": "NOT " + is_positive("{0}.total_amount"),
}

MERGE_QUALITY_AUDIT = f"WITH RECURSIVE {COMMIT_GRAPH_CTES}, {_MERGE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) FILTER (main IS NOT NULL AND {condition.format("main")}) AS count_before,
               count(*) FILTER (taken IS NOT NULL AND {condition.format("taken")}) AS count_after,
               (check_name = 'row_count') = (count_after > 0) AS passed
        FROM merged"""
    for name, condition in _AUDIT_CONDITIONS.items()
)

ROLLBACK_TO_TAG = f"WITH RECURSIVE {COMMIT_GRAPH_CTES} " + " UNION ALL ".join(
    f"""SELECT '{entity}s' AS table_name, {entity}_id AS row_key,
               CASE WHEN tagged IS NULL THEN 'remove' WHEN main IS NULL THEN 'restore' ELSE 'revert' END AS action
        FROM {_join_snapshots(entity, main=ref("main"), tagged=ref("v4"))} WHERE main IS DISTINCT FROM tagged"""
    for entity in _VALUE_COLUMNS
)


def _merge_by_cell(entity: str) -> str:
    """Build a cell-level merge of dev into main, with the merged row (``taken``) and conflict count per key."""

    def merged_value_expr(accessor: str = "") -> str:
        return f"CASE WHEN dev{accessor} IS DISTINCT FROM base{accessor} THEN dev{accessor} ELSE main{accessor} END"

    def conflict_flag_expr(accessor: str = "") -> str:
        pairs = (("dev", "base"), ("main", "base"), ("dev", "main"))
        return f"({' AND '.join(f'{a}{accessor} IS DISTINCT FROM {b}{accessor}' for a, b in pairs)})::INT"

    field_accessors = {name: f"['{name}']" for name in _VALUE_COLUMNS[entity]}
    return f"""(
    SELECT '{entity}s' AS table_name, {entity}_id AS row_key, base, main, dev,
           base IS NOT NULL AND main IS NOT NULL AND dev IS NOT NULL AS by_cell,
           CASE WHEN by_cell THEN struct_pack({", ".join(f"{name} := {merged_value_expr(accessor)}" for name, accessor in field_accessors.items())})
                ELSE {merged_value_expr()} END AS taken,
           CASE WHEN by_cell THEN {" + ".join(map(conflict_flag_expr, field_accessors.values()))} ELSE {conflict_flag_expr()} END AS conflicts
    FROM {_join_snapshots(entity, base=_merge_base(ref("main"), ref("dev")), main=ref("main"), dev=ref("dev"))})"""


BRANCH_CELL_MERGE = (
    f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES}
SELECT table_name, row_key, {", ".join(_VALUE_COLUMNS["order"] + _VALUE_COLUMNS["customer"])}, conflicts, combined
FROM ("""
    + " UNION ALL BY NAME ".join(
        f"""SELECT table_name, row_key, taken.*, conflicts,
           taken IS DISTINCT FROM main AND taken IS DISTINCT FROM dev AS combined
    FROM {_merge_by_cell(entity)} WHERE taken IS NOT NULL"""
        for entity in _VALUE_COLUMNS
    )
    + ")"
)

VERSION_HISTORY_EXPIRY = f"""
WITH RECURSIVE {COMMIT_GRAPH_CTES},
retained AS (
    SELECT commit_id FROM catalog_refs
    UNION SELECT commit_id FROM ancestors JOIN catalog_commits USING (commit_id)
    WHERE committed_at >= TIMESTAMP '2024-12-01'
    UNION SELECT arg_max(commit_id, (committed_at, commit_id)) FROM ancestors JOIN catalog_commits USING (commit_id)
    WHERE head IN (SELECT commit_id FROM catalog_refs WHERE ref_type = 'BRANCH')
      AND commit_id IN (SELECT commit_id FROM ancestors WHERE head = {ref("main")})
    GROUP BY head),
entries AS (
    SELECT 'orders' AS table_name, commit_id, order_id AS row_key, is_delete FROM order_versions
    UNION ALL SELECT 'customers', commit_id, customer_id, is_delete FROM customer_versions),
used AS (
    SELECT DISTINCT table_name, row_key, arg_min(commit_id, depth) AS commit_id, true AS is_used
    FROM entries JOIN chains USING (commit_id) WHERE head IN (FROM retained) GROUP BY table_name, row_key, head)
SELECT table_name, commit_id, count(is_used) AS kept_rows, count(*) - count(is_used) AS archived_rows
FROM entries LEFT JOIN used USING (table_name, row_key, commit_id) WHERE NOT is_delete GROUP BY ALL
"""
