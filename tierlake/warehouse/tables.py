"""Table definitions and schema evolution."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import DataType, DateType, IntegralType, StructField, StructType

from tierlake.errors import CatalogConstraintError, SchemaMismatchError

_PHYSICAL_NAME_KEY = "stored_as"
_TRACKING_KEY = "tracking"

# Strings are excluded because partition paths cannot distinguish an empty string from null.
_PARTITION_TYPES = (IntegralType, DateType)


@dataclass(frozen=True)
class FileLayout:
    """File layout options applied to every write to a table. Columns are referenced by physical name.

    ``indexed`` columns get a Bloom filter in each row group. Spark cannot skip row groups on
    TIMESTAMP_NTZ columns, so ``dated`` columns are also stored as dates for ``Period`` to filter on.
    Changes rewrite whole files, so ``rows_per_file`` limits the write amplification of a changed row.
    """

    sorted_by: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    dated: tuple[str, ...] = ()
    rows_per_file: int | None = None
    rows_per_group: int | None = None


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout. Non-nullable fields are required.

    A column keeps the physical name it was first written with. Renaming, dropping and adding
    columns are therefore metadata-only operations that never rewrite data files.

    *Tracking* columns record row lineage. The first job to use one adds it to the stored table, and
    it is null for rows written by other jobs, so different load types can share a table.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    files: FileLayout = FileLayout()

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise CatalogConstraintError(f"{self.name!r} is not a valid table name")
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise SchemaMismatchError(
                f"{self.name} would have a column twice: {self.columns}"
            )
        if missing_columns := {*self.key, *self.partition_by} - set(self.columns):
            raise SchemaMismatchError(
                f"{self.name} needs {sorted(missing_columns)} for its key or layout"
            )
        if not all(
            isinstance(self.schema[c].dataType, _PARTITION_TYPES)
            for c in self.partition_by
        ):
            raise SchemaMismatchError(
                f"{self.name} can be partitioned by integers and dates only"
            )

    @classmethod
    def declare(
        cls,
        name: str,
        columns: Mapping[str, DataType],
        key: Sequence[str] = (),
        optional: Collection[str] = (),
    ) -> Table:
        """Define a table in which only the ``optional`` columns are nullable."""
        fields = [
            StructField(column, data_type, column in optional)
            for column, data_type in columns.items()
        ]
        return cls(name, StructType(fields), tuple(key))

    @classmethod
    def holding(cls, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Define a table from ``schema``, making every field nullable."""
        return cls(name, schema.toNullable(), tuple(key))

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def tracking(self) -> list[str]:
        return [
            field.name for field in self.schema if field.metadata.get(_TRACKING_KEY)
        ]

    def stored_name(self, column: str) -> str:
        return self.schema[column].metadata.get(_PHYSICAL_NAME_KEY, column)

    def partitioned_by(self, *columns: str) -> Table:
        return replace(self, partition_by=columns)

    def with_files(self, **overrides) -> Table:
        """Return a copy with the given ``FileLayout`` fields overridden."""
        return replace(self, files=replace(self.files, **overrides))

    def with_tracking(self, columns: Mapping[str, DataType]) -> Table:
        """Return the definition with any missing ``columns`` added as tracking columns."""
        new_fields = [
            StructField(c, columns[c], True, {_TRACKING_KEY: True})
            for c in columns
            if c not in self.columns
        ]
        return (
            replace(self, schema=StructType([*self.schema, *new_fields]))
            if new_fields
            else self
        )

    def check(self, schema: StructType, allow_extra: bool = False) -> None:
        """Raise if the column names or types in ``schema`` differ, ignoring order and missing tracking columns."""
        missing_tracking = set(self.tracking) - set(schema.fieldNames())
        expected_fields = [
            field for field in self.schema if field.name not in missing_tracking
        ]
        actual_fields = [
            field for field in schema if field.name in self.columns or not allow_extra
        ]
        expected, actual = (
            {f"{f.name} {f.dataType.simpleString()}" for f in fields}
            for fields in (expected_fields, actual_fields)
        )
        if expected != actual or len(actual_fields) != len(expected_fields):
            raise SchemaMismatchError(
                f"rows do not fit {self.name}: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )

    def add_column(self, name: str, data_type: DataType) -> Table:
        """Add a nullable column. It is null for existing rows, even if a dropped column had the same name."""
        metadata = {_PHYSICAL_NAME_KEY: f"{name}_{uuid.uuid4().hex[:8]}"}
        new_field = StructField(name, data_type, True, metadata)
        return replace(self, schema=StructType([*self.schema, new_field]))

    def drop_column(self, name: str) -> Table:
        self._expect(name)
        return replace(
            self, schema=StructType([f for f in self.schema if f.name != name])
        )

    def rename_column(self, old_name: str, new_name: str) -> Table:
        self._expect(old_name)
        renamed_field = rename_field(
            self.schema[old_name],
            new_name,
            self.stored_name(old_name),
            self.schema[old_name].nullable,
        )
        return Table(
            self.name,
            StructType(
                [
                    renamed_field if field.name == old_name else field
                    for field in self.schema
                ]
            ),
            tuple(new_name if name == old_name else name for name in self.key),
            tuple(new_name if name == old_name else name for name in self.partition_by),
            self.files,
        )

    def _expect(self, column: str) -> None:
        if column not in self.columns:
            raise SchemaMismatchError(f"{self.name} has no column {column!r}")

    def to_json(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "files": asdict(self.files),
        }

    @classmethod
    def from_json(cls, data: dict) -> Table:
        schema = StructType.fromJson(data["schema"])
        layout_options = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in data.get("files", {}).items()
        }
        return cls(
            data["name"],
            schema,
            tuple(data["key"]),
            tuple(data["partition_by"]),
            FileLayout(**layout_options),
        )


def rename_field(
    field: StructField, name: str, physical_name: str, nullable: bool
) -> StructField:
    """Return a copy of ``field`` with the logical ``name`` mapped to ``physical_name``."""
    metadata = {
        key: value for key, value in field.metadata.items() if key != _PHYSICAL_NAME_KEY
    }
    if physical_name != name:
        metadata[_PHYSICAL_NAME_KEY] = physical_name
    return StructField(name, field.dataType, nullable, metadata)
