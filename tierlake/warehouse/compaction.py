"""Compact many small files into fewer large ones without changing the data.

A compaction is a single commit. Readers use the old files until it is committed, and those files
remain available to earlier table versions afterwards.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.files import StorageUsage
from tierlake.warehouse.catalog import MAIN
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.parts import (
    FILE,
    folder_of,
    get_partition_path,
    get_excluded_files,
)
from tierlake.warehouse.tables import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Files below this fraction of the target size are considered small.
SMALL_FILE_RATIO = 0.5


def list_data_files(
    lake: Lakehouse, table: Table | str, ref: str | int = MAIN
) -> DataFrame:
    """Return one row per data file with its partition values, ``file_path`` and ``file_size``."""
    version = lake.version(table, ref)
    return lake.store.list_files(version.table, version.parts).withColumnRenamed(
        FILE, "file_path"
    )


def compact(
    lake: Lakehouse,
    table: Table | str,
    branch: str = MAIN,
    target_bytes: int = TARGET_FILE_BYTES,
) -> bool:
    """Compact small files. Return False if there was nothing to compact.

    Files are bin-packed within each partition to about ``target_bytes``, and each bin becomes
    one task and one output file. Parts whose files are already large are skipped, as are
    partitions whose file count would not drop, so the cost scales with newly appended data.
    """
    name = lake.version(table, branch).table.name
    with lake.transaction(branch, f"Compact {name}") as transaction:
        version = transaction.version(name)
        table_def = version.table
        parts, bin_count = _find_fragmented_parts(lake, version.parts, target_bytes)
        if not parts:
            return False
        bins_df = _bin_pack_files(
            lake.store.list_files(table_def, parts),
            table_def.partition_by,
            target_bytes,
        )
        # Broadcast one row per file, which the driver lists anyway. A shuffle join would shuffle every row twice.
        binned_df = (
            lake.store.read_parts(table_def, parts, with_file=True)
            .join(F.broadcast(bins_df), FILE)
            .drop(FILE)
        )
        transaction.rearrange(
            name, parts, binned_df.repartitionById(bin_count, "_bin").drop("_bin")
        )
        return True


def _find_fragmented_parts(
    lake: Lakehouse, parts: tuple[str, ...], target_bytes: int
) -> tuple[list[str], int]:
    """Return the parts worth compacting and the maximum number of bins they can fill."""
    small_parts = defaultdict(dict)
    for part in parts:
        num_files, size = lake.root.usage([folder_of(part)])
        if size < num_files * target_bytes * SMALL_FILE_RATIO:
            num_active = num_files - len(get_excluded_files(part))
            small_parts[get_partition_path(part)][part] = StorageUsage(
                num_active, size * num_active // num_files
            )
    fragmented_parts, bin_count = [], 0
    for usages in small_parts.values():
        partition_bin_count = max(
            1, math.ceil(sum(usage.bytes for usage in usages.values()) / target_bytes)
        )
        if sum(usage.files for usage in usages.values()) > partition_bin_count:
            fragmented_parts += usages
            bin_count += partition_bin_count
    return fragmented_parts, bin_count


def _bin_pack_files(
    files_df: DataFrame, partition_by: tuple[str, ...], target_bytes: int
) -> DataFrame:
    """Assign each file a zero-based bin ID. The windows run over the file listing, never over data rows."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(FILE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.coalesce(F.sum("file_size").over(preceding_window), F.lit(0))
    binned_df = files_df.withColumn("_bin", F.floor(preceding_bytes / target_bytes))
    return binned_df.select(
        FILE,
        (F.dense_rank().over(Window.orderBy(*partition_by, "_bin")) - 1).alias("_bin"),
    )
