"""Helpers for partitioning a corpus across tasks without skew from hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tierlake.functions.columns import named

# The broadcast size limit, and the per-row overhead of the broadcast hash table.
MAX_BROADCAST_BYTES = 128 << 20
_ENTRY_BYTES = 64

# Id range boundaries are embedded in the query plan, so their number is capped. Past the cap, ranges get larger.
MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 32
_ROWS_PER_BUCKET = 200_000


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return docs_df.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a column name that is not in ``df``, appending underscores to ``candidate`` as needed."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within the broadcast limit.

    The estimate assumes that columns hold numbers, digests or single terms.
    """
    row_bytes = sum(
        8 if isinstance(field.dataType, NumericType) else 48 for field in df.schema
    )
    return (
        F.broadcast(df)
        if row_count * (row_bytes + _ENTRY_BYTES) <= MAX_BROADCAST_BYTES
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class CorpusSize(NamedTuple):
    rows: int
    bytes: int

    def shards(self, shard_bytes: int, at_least: int) -> int:
        """Return the number of shards of ``shard_bytes`` needed. Every row adds a fixed overhead, even if empty."""
        return max(
            math.ceil((self.bytes + 64 * self.rows) / shard_bytes),
            min(at_least, self.rows),
            1,
        )


def compute_corpus_size(docs_df: DataFrame) -> CorpusSize:
    row_count, total_bytes = docs_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return CorpusSize(row_count, total_bytes or 0)


def compute_id_boundaries(
    docs_df: DataFrame, row_count: int, num_ranges: int
) -> list[int]:
    """Return sorted ``doc_id`` boundaries that split ``docs_df`` into about ``num_ranges`` equal-sized ranges.

    Unlike those of ``repartitionByRange``, these boundaries are deterministic across evaluations.
    """
    num_ranges = min(num_ranges, MAX_RANGES)
    sample_modulus = max(row_count // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample_df = (
        docs_df.select("doc_id")
        .dropna()
        .filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    )
    sample_ids = sorted(sample_df.distinct().toArrow()["doc_id"].to_pylist())
    return sorted(
        {
            sample_ids[len(sample_ids) * i // num_ranges]
            for i in range(1, num_ranges)
            if sample_ids
        }
    )


def id_range_index(doc_id: Column, boundaries: Sequence[int]) -> Column:
    """Return the number of ``boundaries`` below ``doc_id`` using binary search, or 0 for a null id."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length())))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundary_array, acc + step - 1) < doc_id, acc + step
        ).otherwise(acc),
    )


def with_running_total(
    df: DataFrame,
    row_count: int,
    group_col: str,
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount`` per group, excluding the current row. ``group_col`` must not be null.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each group into buckets, so
    even a group holding all ``row_count`` rows is summed in parallel. Bucketing does not affect the result.
    """
    bucket_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "earlier_lanes")
    bucket_bits = max(row_count // _ROWS_PER_BUCKET, 255).bit_length()
    bucketed_df = df.withColumn(bucket_col, F.shiftright(order_by[0], 64 - bucket_bits))
    preceding_rows = (Window.unboundedPreceding, -1)
    offsets_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.sum(amount).alias(offset_col)
    )
    offsets_df = offsets_df.withColumn(
        offset_col,
        F.sum(offset_col).over(
            Window.partitionBy(group_col)
            .orderBy(bucket_col)
            .rowsBetween(*preceding_rows)
        ),
    )
    sum_in_bucket = F.sum(amount).over(
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(*preceding_rows)
    )
    running_total = F.coalesce(offset_col, F.lit(0)) + F.coalesce(
        sum_in_bucket, F.lit(0)
    )
    return bucketed_df.join(offsets_df, [group_col, bucket_col]).select(
        *map(named, df.columns), running_total.alias(output_col)
    )
