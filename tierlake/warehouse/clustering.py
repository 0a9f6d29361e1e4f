"""Multi-column clustering, so one copy of a table supports data skipping on any of several columns.

Parquet stores min/max statistics for each column per row group, and scans skip row groups that cannot
match. Rows are therefore sorted along a space-filling curve over the filter columns.
The table key is used for point lookups. It is excluded from the curve, where it would widen the min/max
ranges of all other columns, and gets Bloom filters instead, as do the string columns on the curve.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from tierlake.errors import SchemaMismatchError
from tierlake.frames import create_local_df
from tierlake.functions.columns import named
from tierlake.operators.curves import with_curve_position
from tierlake.warehouse.catalog import MAIN
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.parts import Period, write_of
from tierlake.warehouse.tables import Table

ROWS_PER_FILE = 4_000_000
ROWS_PER_GROUP = 100_000

_CURVE = "_curve"

# A SQL predicate or a Period. Only a Period enables data skipping on TIMESTAMP_NTZ columns.
Lookup = str | Period


def cluster(
    lake: Lakehouse,
    table: Table | str,
    columns: Sequence[str],
    branch: str = MAIN,
    rows_per_group: int = ROWS_PER_GROUP,
    rows_per_file: int = ROWS_PER_FILE,
    full: bool = False,
) -> bool:
    """Cluster the table by ``columns`` in a single commit. Return False if it is already clustered that way.

    The data is unchanged, and earlier versions keep their files. With c columns on the curve and g row
    groups in a partition, a selective filter reads about one in ``g ** (1 / c)`` row groups. Later writes get
    the Bloom filters but not the sort order. Reclustering with the same settings sorts only the new data,
    on a separate curve, unless ``full`` is set.
    """
    table_def = lake.version(table, branch).table
    if not columns or not set(columns) <= set(table_def.columns):
        raise SchemaMismatchError(
            f"{table_def.name} can be clustered by some of {table_def.columns}, not by {list(columns)}"
        )
    types = {name: table_def.schema[name].dataType for name in columns}
    bloom_cols = tuple(
        table_def.stored_name(c)
        for c in columns
        if (c,) == table_def.key or types[c] == StringType()
    )
    ntz_cols = tuple(
        table_def.stored_name(c) for c in columns if types[c] == TimestampNTZType()
    )
    curve_cols = [name for name in columns if (name,) != table_def.key] or columns
    marker_key = f"clustered_by:{','.join(columns)}:{rows_per_group}:{rows_per_file}"
    with lake.transaction(
        branch, f"Cluster {table_def.name} by {', '.join(columns)}"
    ) as transaction:
        version = transaction.version(table_def.name)
        clustered_write_ids = (
            set() if full else set(version.marks.get(marker_key, "").split())
        )
        unclustered_parts = [
            part for part in version.parts if write_of(part) not in clustered_write_ids
        ]
        if marker_key in version.marks and not unclustered_parts:
            return False
        clustered_def = table_def.with_files(
            indexed=bloom_cols,
            dated=ntz_cols,
            rows_per_group=rows_per_group,
            sorted_by=(),
        )
        transaction.alter(table_def.name, lambda _: clustered_def)
        df = lake.store.read_parts(table_def, unclustered_parts)
        row_count = df.count()
        sort_cols = [*map(named, table_def.partition_by), _CURVE]
        curve_df = with_curve_position(df, curve_cols, row_count, _CURVE)
        # The hash splits a heavily skewed curve cell across range partitions.
        num_files = math.ceil(row_count / rows_per_file) or 1
        tie_breaker = F.hash(*map(named, table_def.key or table_def.columns))
        partitioned_df = curve_df.repartitionByRange(num_files, *sort_cols, tie_breaker)
        transaction.rearrange(
            table_def.name,
            unclustered_parts,
            partitioned_df.sortWithinPartitions(*sort_cols).drop(_CURVE),
        )
        write_ids = set(map(write_of, transaction.version(table_def.name).parts))
        transaction.mark(table_def.name, marker_key, " ".join(sorted(write_ids)))
    return True


def read_with_lookup(
    lake: Lakehouse, table: Table | str, lookup: Lookup, ref: str | int = MAIN
) -> DataFrame:
    return (
        lake.read(table, ref, period=lookup)
        if isinstance(lookup, Period)
        else lake.read(table, ref, where=lookup)
    )


def lookup_costs(
    lake: Lakehouse,
    table: Table | str,
    lookups: Mapping[str, Lookup],
    ref: str | int = MAIN,
) -> DataFrame:
    """Run each named lookup and report its ``matching_rows``, ``rows_read`` and ``read_share``.

    ``rows_read`` comes from Spark's scan metrics, after partition pruning and skipping by statistics and Bloom filters.
    """
    commit_id = lake.catalog.resolve(ref).commit_id
    costs = []
    total_rows = lake.read(table, commit_id).count()
    for name, lookup in lookups.items():
        matching_rows, rows_read = _measure_scan(
            read_with_lookup(lake, table, lookup, commit_id)
        )
        costs.append(
            (
                name,
                matching_rows,
                rows_read,
                rows_read / total_rows if total_rows else 0.0,
            )
        )
    return create_local_df(
        lake.spark,
        costs,
        "lookup string, matching_rows bigint, rows_read bigint, read_share double",
    )


def _measure_scan(filtered_df: DataFrame) -> tuple[int, int]:
    execution = filtered_df.select()._jdf.queryExecution()
    matching_rows = execution.toRdd().count()
    return (
        matching_rows,
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value(),
    )
