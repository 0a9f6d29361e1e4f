"""Cell-level and row-level three-way merges of aligned rows.

The side that changed a value since the base wins, and three different values are a conflict. A row
present in all three versions is merged per *cell*, so edits to different columns combine. Otherwise the
rule applies to the whole row, and a missing row counts as a value: a delete conflicts with any edit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import named, quoted, sql_text
from tierlake.operators.diff import Side

# Placeholder column name used to report a row-level conflict.
WHOLE_ROW = "*"

_EMPTY_ARRAY_SQL = "CAST(array() AS array<string>)"


class RowVersion(NamedTuple):
    """SQL expressions for a version's ``row`` (a nullable struct) and its unresolved columns (``undecided``).

    Also represents a merge result, with its conflicts in ``undecided``. An unresolved cell never compares equal.
    """

    row: str
    undecided: str = _EMPTY_ARRAY_SQL

    def cell(self, name: str) -> tuple[str, str]:
        """Return SQL for the value of a cell (or ``WHOLE_ROW``) and for whether it is unresolved."""
        if name == WHOLE_ROW:
            return self.row, f"size({self.undecided}) > 0"
        return (
            f"{self.row}.{quoted(name)}",
            f"array_contains({self.undecided}, {sql_text(name)})",
        )


def merge_three_way(
    base: RowVersion,
    source: RowVersion,
    target: RowVersion,
    columns: Sequence[str],
    prefer: Side | None = None,
) -> RowVersion:
    """Build SQL for the merged row and its conflicts. The source wins conflicts unless the target is preferred.

    ``columns`` must list every field of the row, or be empty for a row-level merge.
    """

    def merge_cell(name: str) -> tuple[str, str]:
        (
            (base_value, base_unresolved),
            (source_value, source_unresolved),
            (target_value, target_unresolved),
        ) = (s.cell(name) for s in (base, source, target))
        source_unchanged, target_unchanged = (
            f"({value} <=> {base_value} AND NOT {base_unresolved})"
            for value in (source_value, target_value)
        )
        merged_value = (
            f"IF({target_unchanged}, {source_value}, {target_value})"
            if prefer == "target"
            else f"IF({source_unchanged}, {target_value}, {source_value})"
        )
        is_conflict = f"{source_unresolved} OR {target_unresolved} OR NOT ({source_value} <=> {target_value} OR {source_unchanged} OR {target_unchanged})"
        return merged_value, f"IF({is_conflict}, {sql_text(name)}, NULL)"

    row, row_conflict = merge_cell(WHOLE_ROW)
    if not columns:
        return RowVersion(row, f"array_compact(array({row_conflict}))")
    merged_cells = {name: merge_cell(name) for name in columns}
    by_cell = " AND ".join(
        f"{side.row} IS NOT NULL AND NOT array_contains({side.undecided}, '{WHOLE_ROW}')"
        for side in (base, source, target)
    )
    fields = ", ".join(
        f"{value} AS {quoted(name)}" for name, (value, _) in merged_cells.items()
    )
    cell_conflicts = ", ".join(conflict for _, conflict in merged_cells.values())
    return RowVersion(
        f"IF({by_cell}, struct({fields}), {row})",
        f"array_compact(IF({by_cell}, array({cell_conflicts}), array({row_conflict})))",
    )


def incoming_changes(
    aligned_df: DataFrame,
    by_cell: bool = False,
    prefer: Side | None = None,
    base: RowVersion = RowVersion("base"),
) -> DataFrame:
    """Return the aligned rows where ``source`` has changed since ``base`` and differs from ``target``.

    Adds the ``merged``, ``conflicts`` and ``is_conflict`` columns.
    """
    columns = aligned_df.schema["source"].dataType.fieldNames() if by_cell else ()
    merged = merge_three_way(
        base, RowVersion("source"), RowVersion("target"), columns, prefer
    )
    incoming_df = aligned_df.filter(
        f"NOT source <=> target AND (NOT source <=> {base.row} OR size({base.undecided}) > 0)"
    )
    merged_df = incoming_df.selectExpr(
        "*", f"{merged.row} AS merged", f"{merged.undecided} AS conflicts"
    )
    return merged_df.withColumn("is_conflict", F.size("conflicts") > 0)


def conflicting_cells(
    incoming_df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per conflict, with the key, ``column_name``, and base, source and target values as strings.

    Row-level conflicts show each row as JSON, or null where the key is absent.
    """

    def format_value_sql(side: str) -> str:
        cases = (
            f"WHEN {sql_text(name)} THEN CAST({side}.{quoted(name)} AS STRING)"
            for name in values
        )
        row_json = f"IF({side} IS NULL, NULL, to_json(struct({', '.join(f'{side}.{quoted(name)}' for name in values)})))"
        return f"CASE column_name WHEN '{WHOLE_ROW}' THEN {row_json} {' '.join(cases)} END AS {side}_value"

    exploded_df = incoming_df.select(
        *map(named, key),
        "base",
        "source",
        "target",
        F.explode("conflicts").alias("column_name"),
    )
    return exploded_df.selectExpr(
        *map(quoted, key),
        "column_name",
        *map(format_value_sql, ("base", "source", "target")),
    )
