"""Global row numbering, pagination and quantiles without a single-partition sort.

Rows are range-partitioned, and a row's position is its index within its partition plus the size of
all preceding partitions. Partition boundaries are sampled and vary between evaluations, so the
partitioned rows are materialized before anything is counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import named
from tierlake.scratch import materialize

# monotonically_increasing_id stores the row index within the partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Maximum offset applied directly in the final sort. Larger offsets narrow the key range first.
MAX_DIRECT_OFFSET = 10_000
_BOUNDS = 48


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    keys = [named(name) for name in order_by]
    partitioned_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index}
        )
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, weight: Column
) -> tuple[dict[int, int], int]:
    """Return the cumulative weight before each partition, and the total. Collects one row per shuffle partition."""
    offsets, total = {}, 0
    for partition_id, size in sorted(
        partitioned_df.groupBy("_range").agg(F.sum(weight)).collect()
    ):
        offsets[partition_id] = total
        total += size
    return offsets, total


def with_position(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add each row's zero-based position when sorted by the unique key ``order_by``."""
    partitioned_df = _partition_by_range(df, order_by)
    offsets, _ = _compute_partition_offsets(partitioned_df, F.lit(1))
    offsets_sql = ",".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = F.get(F.expr(f"array({offsets_sql})"), F.col("_range")) + F.col("_place")
    return partitioned_df.withColumn(output_col, position).drop("_range", "_place")


def with_slice(df: DataFrame, order_by: Sequence[str], slice_size: int) -> DataFrame:
    """Add ``row_offset``, the start position of the slice of ``slice_size`` rows that contains the row."""
    if slice_size < 1:
        raise ValueError("a slice holds at least one row")
    position = F.col("row_offset")
    return with_position(df, order_by, "row_offset").withColumn(
        "row_offset", position - position % slice_size
    )


def page(
    df: DataFrame,
    order_by: Sequence[str],
    offset: int,
    limit: int,
    skipped_at_once: int = MAX_DIRECT_OFFSET,
) -> DataFrame:
    """Return ``limit`` rows starting at ``offset``, sorted by the unique key ``order_by``, with their ``position``.

    The table is not shuffled or materialized. While the remaining offset exceeds ``skipped_at_once``,
    rows are counted against sampled key bounds and the search narrows to the range containing the page.
    """
    keys, skipped, attempt = [named(name) for name in order_by], 0, 0
    while offset - skipped > skipped_at_once:
        attempt += 1
        sample_df = (
            df.select(*keys).orderBy(F.xxhash64(F.lit(attempt), *keys)).limit(_BOUNDS)
        )
        bounds = sample_df.select(*(key.cast("string") for key in keys)).collect()
        before_bound = [~_is_at_or_after(df, order_by, bound) for bound in bounds]
        *counts, row_count = df.agg(
            *map(F.count_if, before_bound), F.count("*")
        ).first()
        if offset - skipped >= row_count:
            df, skipped = df.limit(0), offset
            break
        if upper_candidates := [
            i for i, count in enumerate(counts) if count >= offset - skipped + limit
        ]:
            df = df.filter(before_bound[min(upper_candidates, key=counts.__getitem__)])
        if lower_candidates := [
            i for i, count in enumerate(counts) if count <= offset - skipped
        ]:
            lower_index = max(lower_candidates, key=counts.__getitem__)
            df, skipped = (
                df.filter(~before_bound[lower_index]),
                skipped + counts[lower_index],
            )
        elif len(bounds) == row_count:
            break
    page_df = df.orderBy(*keys).offset(offset - skipped).limit(limit)
    return page_df.withColumn(
        "position",
        F.row_number().over(Window.orderBy(*keys)).cast("bigint") + offset - 1,
    )


def get_page_after(
    df: DataFrame, order_by: Sequence[str], last_key: Sequence[object], limit: int
) -> DataFrame:
    """Return the ``limit`` rows after ``last_key``. Keyset pagination takes one filtered scan at any page depth."""
    keys = [named(name) for name in order_by]
    is_after = _is_at_or_after(df, order_by, last_key) & (
        F.struct(*keys) != F.struct(*_to_typed_literals(df, order_by, last_key))
    )
    return df.filter(is_after).orderBy(*keys).limit(limit)


def _to_typed_literals(
    df: DataFrame, order_by: Sequence[str], key: Sequence[object]
) -> list[Column]:
    string_values = (None if value is None else str(value) for value in key)
    return [
        F.lit(value).cast(df.schema[name].dataType).alias(name)
        for name, value in zip(order_by, string_values)
    ]


def _is_at_or_after(
    df: DataFrame, order_by: Sequence[str], key: Sequence[object]
) -> Column:
    """Check whether a row sorts at or after ``key``. The extra first-column check enables predicate pushdown."""
    first, *_ = bound = _to_typed_literals(df, order_by, key)
    predicate = F.struct(*map(named, order_by)) >= F.struct(*bound)
    return predicate if key[0] is None else predicate & (named(order_by[0]) >= first)


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows, numbered in ``row_no``, with the total row count in ``total_records``."""
    keys = [named(name) for name in order_by]
    return (
        df.orderBy(*keys)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*keys)).alias("row_no"),
            "*",
            df.agg(F.count("*")).scalar().alias("total_records"),
        )
    )


def exact_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of the non-null values, interpolating linearly at position ``p * (n - 1)``.

    ``F.percentile`` collects all distinct values in one task. This function counts and range-partitions
    them instead, then searches only the partitions that contain a required rank.
    """
    counts_df = (
        df.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    partitioned_df = _partition_by_range(counts_df, ["value"])
    offsets, total = _compute_partition_offsets(partitioned_df, F.col("count"))
    if not total:
        return [None] * len(probabilities)
    positions = [p * (total - 1) for p in probabilities]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    partition_ids = [
        max(partition_id for partition_id, offset in offsets.items() if offset <= rank)
        for rank in ranks
    ]
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = partitioned_df.filter(
        F.col("_range").isin(partition_ids)
    ).withColumn("seen", F.sum("count").over(cumulative_window))
    rank_values = cumulative_df.agg(
        *(
            F.min(
                F.when(
                    (F.col("_range") == partition_id)
                    & (F.col("seen") > rank - offsets[partition_id]),
                    F.col("value"),
                )
            )
            for rank, partition_id in zip(ranks, partition_ids)
        )
    ).first()
    value_by_rank = dict(zip(ranks, rank_values))
    return [
        _interpolate(
            value_by_rank[math.floor(position)],
            value_by_rank[math.ceil(position)],
            position % 1,
        )
        for position in positions
    ]


def _interpolate(low: float, high: float, fraction: float) -> float:
    return (
        float(low)
        if low == high
        else float(low) * (1 - fraction) + float(high) * fraction
    )
