"""Read and write the Parquet folders that store table data.

Each write goes to a new folder, ``<table>/_write=<id>/_group=<name>``, with any partition folders
under it. Files are immutable, so branches can safely share them. A *part* is the path of such a
folder, followed by the names of any files in it that have since been rewritten and are now excluded.

Projections over all columns of a table use SQL expression strings. This takes one JVM call
regardless of table width, whereas ``Column`` objects cost several calls each.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from queue import Empty, SimpleQueue
from threading import Thread
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tierlake.errors import SchemaMismatchError
from tierlake.files import Folder
from tierlake.frames import create_local_df
from tierlake.functions.columns import named, quoted, sql_text
from tierlake.functions.dates import timestamp_ntz_literal
from tierlake.scratch import SMALL_DICTIONARY_OPTIONS
from tierlake.warehouse.catalog import TableVersion
from tierlake.warehouse.tables import FileLayout, Table

# Optional metadata column on reads, containing the path of each row's data file.
FILE = "_file"

# Change type column and its values. An update produces two rows: a pre-image and a post-image.
CHANGE = "_change"
INSERTED = "insert"
DELETED = "delete"
REPLACED = "before_update"
UPDATED = "update"

# Group name for a write that is not split into batches.
WHOLE = "all"

# How long to wait for observed metrics after a write before computing them from the output files.
COUNT_WAIT_SECONDS = 30

# A rewrite compacts files whose average size is below this threshold. Larger ones are not worth a shuffle.
SMALL_FILE_BYTES = 512 * 1024

_GROUP = "_group"
_FILE_PATH = f"_metadata.file_path AS {FILE}"
_WITHOUT = "\t"


class Period(NamedTuple):
    """A time range filter on ``column``, from ``start`` (inclusive) to ``end`` (exclusive)."""

    column: str
    start: datetime
    end: datetime


class WriteResult(NamedTuple):
    folders: tuple[str, ...]
    rows: int


class ChangeSet(NamedTuple):
    """A change data folder, its change count, and the data files containing the original rows."""

    folder: str
    count: int
    files: list[str]


class ValidatedBatches(NamedTuple):
    """Output folders for valid and rejected rows, keyed by batch name, and their total row counts."""

    kept: dict[str, str]
    rejected: dict[str, str]
    kept_rows: int
    rejected_rows: int


class PartStore:
    """Reads and writes Parquet folders as DataFrames, independently of commits."""

    def __init__(self, spark: SparkSession, root: Folder):
        self._spark = spark
        self._root = root

    def read(self, version: TableVersion) -> DataFrame:
        """Read a table version with a plain scan of its folders."""
        return self.read_parts(version.table, version.parts)

    def read_parts(
        self,
        table: Table,
        parts: Sequence[str],
        with_file: bool = False,
        period: Period | None = None,
    ) -> DataFrame:
        """Read ``parts``, optionally filtering by ``period`` and adding the ``FILE`` path column."""
        if not parts:
            schema = StructType(
                [StructField(field.name, field.dataType) for field in table.schema]
            )
            return create_local_df(
                self._spark, [], schema.add(FILE, "string") if with_file else schema
            )
        df = (
            self._reader(table)
            .schema(_physical_schema(table))
            .parquet(*self._paths(parts))
        )
        if period:
            df = df.filter(_period_filter(table, period))
        return _filter_active_files(df, parts).selectExpr(
            *_logical_column_exprs(table), *([_FILE_PATH] if with_file else [])
        )

    def files_with(
        self, version: TableVersion, row_filter: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the data files with rows matching ``row_filter``. Collects one path per file to the driver."""
        if not version.parts:
            return []
        matched_df = row_filter(
            self.read_parts(version.table, version.parts, with_file=True)
        )
        return [file for (file,) in matched_df.select(FILE).distinct().collect()]

    def split_off(
        self, parts: Sequence[str], files: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split ``parts`` into the given ``files`` and the remainder. Externally attached parts are never split."""
        names_by_label = defaultdict(list)
        selected = []
        remaining = []
        for folder, _, name in (file.rpartition("/") for file in sorted(files)):
            names_by_label[get_part_label(folder)].append(name)
        for part in parts:
            folder, file_names = folder_of(part), names_by_label.get(
                get_part_label(part)
            )
            if not file_names:
                remaining.append(part)
            elif not get_part_label(part) or len(file_names) + len(
                get_excluded_files(part)
            ) == self._root.count(f"{folder}/part-*"):
                selected.append(part)
            else:
                selected += [f"{folder}/{name}" for name in file_names]
                remaining.append(
                    _WITHOUT.join(
                        [folder, *sorted([*get_excluded_files(part), *file_names])]
                    )
                )
        return selected, remaining

    def has_small_files(self, parts: Sequence[str]) -> bool:
        """Return whether the average file size in ``parts`` is below ``SMALL_FILE_BYTES``, without opening files."""
        file_count, total_bytes = self._root.usage(map(folder_of, parts))
        return total_bytes < file_count * SMALL_FILE_BYTES

    def list_files(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """List each data file's partition values, ``FILE`` path and ``file_size``, without opening it."""
        if not parts:
            empty_df = self.read_parts(table, parts, with_file=True)
            return empty_df.selectExpr(
                *map(quoted, table.partition_by), FILE, "0L AS file_size"
            )
        files_df = self._reader(table).format("binaryFile").load(self._paths(parts))
        partition_cols = (
            F.col(quoted(table.stored_name(name)))
            .cast(table.schema[name].dataType)
            .alias(name)
            for name in table.partition_by
        )
        return _filter_active_files(files_df, parts).select(
            *partition_cols, F.expr(_FILE_PATH), "_metadata.file_size"
        )

    def files_in(self, folders: Sequence[str]) -> DataFrame:
        """List all data files in ``folders``, including excluded ones, without opening them.

        The ``FILE`` paths have the same format as those returned by reads.
        """
        if not folders:
            return create_local_df(self._spark, [], f"{FILE} string")
        files_df = self._spark.read.format("binaryFile").load(
            self._paths(folders), recursiveFileLookup=True
        )
        return files_df.selectExpr(_FILE_PATH)

    def write(
        self, table: Table, rows: DataFrame, rebalance: bool = True
    ) -> WriteResult:
        """Write ``rows`` to one folder per partition. A null in a required column fails the entire write.

        Rebalancing lets adaptive query execution coalesce small partitions and split large ones, so
        each partition has few files and skewed partitions are still written by many tasks.
        """
        table.check(rows.schema)
        if rebalance and table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        physical_df = rows.selectExpr(
            *_alias_exprs(_physical_column_exprs(table, rows))
        )
        partition_by = [table.stored_name(column) for column in table.partition_by]
        folder = f"{self._new_write(table)}/{_GROUP}={WHOLE}"
        (row_count,) = self._save(
            table, physical_df, folder, partition_by, ["count(*)"]
        )
        if not row_count:
            return WriteResult((), 0)
        folders = (
            self._root.glob(folder + "/*=*" * len(partition_by))
            if partition_by
            else [folder]
        )
        return WriteResult(tuple(folders), row_count)

    def write_changes(self, table: Table, rows: DataFrame) -> ChangeSet:
        """Write changed ``rows`` with their ``CHANGE`` type and, for existing rows, their source ``FILE``."""
        physical_df = rows.selectExpr(
            *_alias_exprs(_physical_column_exprs(table, rows)), CHANGE, FILE
        )
        folder = f"{self._new_write(table)}/{_GROUP}=changes"
        metric_exprs = [f"count_if({CHANGE} <> '{REPLACED}')", f"collect_set({FILE})"]
        return ChangeSet(
            folder,
            *self._save(
                Table(table.name, table.schema), physical_df, folder, [], metric_exprs
            ),
        )

    def read_changes(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read change records from ``folders``, with their ``CHANGE`` type and the change data ``FILE`` path."""
        changes_df = self._spark.read.schema(
            _physical_schema(table).add(CHANGE, "string")
        ).parquet(*self._paths(folders))
        return changes_df.selectExpr(*_logical_column_exprs(table), CHANGE, _FILE_PATH)

    def write_batches(
        self, table: Table, rows: DataFrame, batch_col: Column
    ) -> dict[str, str]:
        """Write one folder per ``batch_col`` value and return the folders by value. Values must be path-safe."""
        folder = self._new_write(table)
        physical_df = rows.withColumn(_GROUP, batch_col).selectExpr(
            *_alias_exprs(_physical_column_exprs(table, rows)), _GROUP
        )
        self._save(
            table, physical_df.hint("rebalance", _GROUP), folder, [_GROUP], ["count(*)"]
        )
        return {
            part.rpartition("=")[2]: part
            for part in self._root.glob(f"{folder}/{_GROUP}=*")
        }

    def write_sorted_out(
        self,
        table: Table,
        rejects_table: Table,
        rows: DataFrame,
        rejected: Column,
        batch_col: Column | None = None,
    ) -> ValidatedBatches:
        """Route rows matching ``rejected`` to ``rejects_table`` and all other rows to ``table``.

        ``batch_col`` provides path-safe names that separate the rows of different loads. A single
        write is partitioned into ``kept-<batch>`` and ``rejected-<batch>``, so each row reaches
        exactly one destination even if the input is nondeterministic. Each file has the columns of
        both tables, with the other table's columns set to null. Rows are rebalanced by batch
        first; otherwise, every task would write a file for every batch.
        """
        table.check(rows.schema, allow_extra=True)
        if table.partition_by or rejects_table.partition_by:
            raise SchemaMismatchError(
                f"{table.name} is partitioned; write its rejects separately"
            )
        valid_exprs = _physical_column_exprs(table, rows)
        rejected_exprs = {
            rejects_table.stored_name(name): quoted(name)
            for name in rejects_table.columns
            if name in rows.columns
        }
        column_exprs = {
            name: f"IF(_rejected, {rejected_exprs.get(name, 'NULL')}, {valid_exprs.get(name, 'NULL')})"
            for name in valid_exprs | rejected_exprs
        }
        column_exprs[_GROUP] = "concat(IF(_rejected, 'rejected-', 'kept-'), _batch)"
        flagged_df = rows.withColumns(
            {
                "_rejected": rejected,
                "_batch": F.lit(WHOLE) if batch_col is None else batch_col,
            }
        )

        folder = self._new_write(table)
        folders_by_status = {"kept": {}, "rejected": {}}
        count_exprs = [
            f"count_if(startswith({_GROUP}, '{status}'))"
            for status in folders_by_status
        ]
        physical_df = flagged_df.selectExpr(*_alias_exprs(column_exprs))
        output_df = (
            physical_df if batch_col is None else physical_df.hint("rebalance", _GROUP)
        )
        valid_count, rejected_count = self._save(
            table, output_df, folder, [_GROUP], count_exprs
        )
        for part in self._root.glob(f"{folder}/{_GROUP}=*"):
            status, name = part.rpartition("=")[2].split("-", 1)
            folders_by_status[status][name] = part
        return ValidatedBatches(
            folders_by_status["kept"],
            folders_by_status["rejected"],
            valid_count,
            rejected_count,
        )

    def _save(
        self,
        table: Table,
        rows: DataFrame,
        folder: str,
        by: Sequence[str],
        metric_exprs: Sequence[str],
    ) -> list:
        """Write ``rows`` partitioned ``by`` the given columns and return the observed ``metric_exprs`` aggregates."""
        path = self._root.path(folder)
        observation = Observation()
        metric_cols = [
            F.expr(f"{expr} AS figure_{index}")
            for index, expr in enumerate(metric_exprs)
        ]
        observed_df = rows.observe(observation, *metric_cols)
        if timestamp_columns := [
            name for name in table.files.dated if name in rows.columns
        ]:
            observed_df = observed_df.withColumns(
                {
                    _date_column_name(name): named(name).cast("date")
                    for name in timestamp_columns
                }
            )
        if sort_columns := [
            name for name in table.files.sorted_by if name in rows.columns
        ]:
            observed_df = observed_df.sortWithinPartitions(
                *map(quoted, [*by, *sort_columns])
            )
        observed_df.write.partitionBy(*by).options(
            **_write_options(table.files)
        ).parquet(path)
        metrics = (
            _get_observed_metrics(observation)
            or self._spark.read.schema(rows.schema)
            .parquet(path)
            .agg(*metric_cols)
            .first()
        )
        return [metrics[f"figure_{index}"] for index in range(len(metric_cols))]

    def _paths(self, parts: Sequence[str]) -> list[str]:
        return [self._root.path(folder_of(part)) for part in parts]

    def _reader(self, table: Table) -> DataFrameReader:
        reader = self._spark.read
        return (
            reader.option("basePath", self._root.path(table.name))
            if table.partition_by
            else reader
        )

    def _new_write(self, table: Table) -> str:
        return f"{table.name}/_write=w{uuid.uuid4().hex}"


def folder_of(part: str) -> str:
    return part.partition(_WITHOUT)[0]


def get_excluded_files(part: str) -> list[str]:
    """Return the names of files in a part's folder that no longer belong to the part."""
    return part.split(_WITHOUT)[1:]


def get_partition_path(part: str) -> str:
    """Return a part's trailing partition path, such as ``year=2024/month=6``."""
    return folder_of(part).partition(f"/{_GROUP}=")[2].partition("/")[2]


def get_part_label(part: str) -> str:
    """Return the label identifying a part within its table. All externally attached parts share one label."""
    return folder_of(part).partition("/_write=")[2]


def write_of(part: str) -> str:
    """Return the ID of the write that created a part."""
    return get_part_label(part).partition("/")[0]


def file_part_label_column() -> Column:
    """Return a column that extracts the part label from each row's ``FILE`` path."""
    suffix_expr = f"substring_index({FILE}, '/_write=', -1)"
    label_expr = f"left({suffix_expr}, length({suffix_expr}) - length(substring_index({FILE}, '/', -1)) - 1)"
    # Keep the expression non-nullable so joins do not evaluate it again for a null check.
    return F.expr(
        f"coalesce(IF(octet_length({suffix_expr}) < octet_length({FILE}), {label_expr}, NULL), '')"
    )


def diff_part_paths(parts: Sequence[str], others: Sequence[str]) -> list[str]:
    """Return the paths in ``parts`` but not in ``others``: whole parts, or individual files for shared folders."""
    other_excluded_files = {
        folder_of(part): set(get_excluded_files(part)) for part in others
    }
    paths = []
    for part in parts:
        if (folder := folder_of(part)) in other_excluded_files:
            paths += [
                f"{folder}/{name}"
                for name in sorted(
                    other_excluded_files[folder].difference(get_excluded_files(part))
                )
            ]
        else:
            paths.append(part)
    return paths


def _filter_active_files(files: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Filter out excluded files. Spark applies path filters during file listing, so they are never opened."""
    excluded_sql = ", ".join(
        sql_text(f"{get_part_label(part)}/{name}")
        for part in parts
        for name in get_excluded_files(part)
    )
    return (
        files.filter(
            f"substring_index(_metadata.file_path, '/_write=', -1) NOT IN ({excluded_sql})"
        )
        if excluded_sql
        else files
    )


def _write_options(layout: FileLayout) -> dict[str, object]:
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        "maxRecordsPerFile": layout.rows_per_file,
        "parquet.block.row.count.limit": layout.rows_per_group,
        # Lookups also use dictionary filtering to skip row groups, so indexed tables keep full-size dictionaries.
        **({} if layout.indexed else SMALL_DICTIONARY_OPTIONS),
    }
    for name in layout.indexed:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = layout.rows_per_group
    return {name: value for name, value in options.items() if value is not None}


def _get_observed_metrics(observation: Observation) -> dict | None:
    """Return the observed metrics of a completed job, or None on timeout.

    Metrics are delivered as a listener event. Spark drops these events when a large cluster produces
    them faster than they are processed, in which case a plain ``get`` would block indefinitely.
    """
    result_queue = SimpleQueue()
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return result_queue.get(timeout=COUNT_WAIT_SECONDS)
    except Empty:
        return None


def _physical_schema(table: Table) -> StructType:
    fields = [
        StructField(table.stored_name(field.name), field.dataType)
        for field in table.schema
    ]
    return StructType(
        [
            *fields,
            *(
                StructField(_date_column_name(name), DateType())
                for name in table.files.dated
            ),
        ]
    )


def _date_column_name(physical_name: str) -> str:
    return f"_day_of_{physical_name}"


def _period_filter(table: Table, period: Period) -> Column:
    """Build a time range predicate on physical columns. The derived date column is null in files that predate it."""
    physical_name = table.stored_name(period.column)
    in_period = (named(physical_name) >= timestamp_ntz_literal(period.start)) & (
        named(physical_name) < timestamp_ntz_literal(period.end)
    )
    if physical_name not in table.files.dated:
        return in_period
    date_col = named(_date_column_name(physical_name))
    return in_period & (
        date_col.isNull() | date_col.between(period.start.date(), period.end.date())
    )


def _logical_column_exprs(table: Table) -> list[str]:
    return _alias_exprs(
        {column: quoted(table.stored_name(column)) for column in table.columns}
    )


def _physical_column_exprs(table: Table, rows: DataFrame) -> dict[str, str]:
    """Map physical column names to SQL expressions, omitting tracking columns missing from ``rows``."""
    missing_columns = set(table.tracking) - set(rows.columns)
    return {
        table.stored_name(column): _enforce_nullability_expr(table, column)
        for column in table.columns
        if column not in missing_columns
    }


def _alias_exprs(values: dict[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in values.items()]


def _assert_not_null_expr(table: Table, column: str) -> str:
    message = sql_text(f"{table.name}.{column} is required but null")
    return f"coalesce({quoted(column)}, raise_error({message}))"


def _enforce_nullability_expr(table: Table, column: str) -> str:
    return (
        quoted(column)
        if table.schema[column].nullable
        else _assert_not_null_expr(table, column)
    )
