"""Three-way merges of table definitions.

Columns are identified by their physical name in the data files. Physical names survive renames and
are never reused, so a dropped column stays distinct from a later one with the same logical name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType

from tierlake.operators.diff import Side
from tierlake.warehouse.tables import Table, rename_field


class MergedDefinition(NamedTuple):
    """A merged table definition. ``clashes`` describes the column changes that conflict between the two sides."""

    table: Table
    clashes: list[str]


def merge_definitions(
    base: Table, source: Table, target: Table, prefer: Side | None = None
) -> MergedDefinition | None:
    """Merge both sides' column renames, drops and additions without rewriting data files.

    A column conflicts if the sides renamed it differently, or if one renamed it and the other dropped
    it. The target takes precedence unless ``prefer`` selects the source. Two columns also conflict if
    they would share a name; both are kept, and the one from the non-preferred side is suffixed with
    that side's name. A column missing from either side becomes nullable.

    Return None if the tables are incompatible: their keys, partition columns or column types differ.
    """
    base_fields, source_fields, target_fields = (
        {table.stored_name(f.name): f for f in table.schema}
        for table in (base, source, target)
    )
    has_type_mismatch = any(
        source_fields[column].dataType != target_fields[column].dataType
        for column in source_fields.keys() & target_fields.keys()
    )
    if has_type_mismatch or _key_and_partition_columns(
        source
    ) != _key_and_partition_columns(target):
        return None

    preferred_fields, other_side = (
        (source_fields, "target") if prefer == "source" else (target_fields, "source")
    )
    merged_names, conflicts = {}, []
    for column in base_fields | source_fields | target_fields:
        base_name, source_name, target_name = (
            _get_field_name(side, column)
            for side in (base_fields, source_fields, target_fields)
        )
        merged_names[column] = target_name if source_name == base_name else source_name
        if len({base_name, source_name, target_name}) == 3:
            description = f"{_describe_column_change(source_name)} on the source and {_describe_column_change(target_name)} on the target"
            conflicts.append(f"column {base_name or column} is {description}")
            merged_names[column] = _get_field_name(preferred_fields, column)
    merged_names = {
        column: name for column, name in merged_names.items() if name is not None
    }

    name_counts = Counter(name.lower() for name in merged_names.values())
    for column, name in merged_names.items():
        if name_counts[name.lower()] > 1 and (
            column not in preferred_fields or preferred_fields[column].name != name
        ):
            conflicts.append(f"two different columns are called {name}")
            while merged_names[column].lower() in name_counts:
                merged_names[column] += f"_{other_side}"
            name_counts[merged_names[column].lower()] = 1

    fields = []
    for column, name in merged_names.items():
        is_nullable = any(
            column not in side or side[column].nullable
            for side in (source_fields, target_fields)
        )
        fields.append(
            rename_field(
                target_fields.get(column) or source_fields[column],
                name,
                column,
                is_nullable,
            )
        )
    key, partition_by = (
        tuple(map(merged_names.get, columns))
        for columns in _key_and_partition_columns(target)
    )
    file_layout = source.files if target.files == base.files else target.files
    return MergedDefinition(
        Table(target.name, StructType(fields), key, partition_by, file_layout),
        conflicts,
    )


def _key_and_partition_columns(table: Table) -> list[list[str]]:
    return [
        list(map(table.stored_name, columns))
        for columns in (table.key, table.partition_by)
    ]


def _get_field_name(
    fields: Mapping[str, StructField], physical_name: str
) -> str | None:
    return fields[physical_name].name if physical_name in fields else None


def _describe_column_change(name: str | None) -> str:
    return "dropped" if name is None else f"called {name}"
