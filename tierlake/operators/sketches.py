"""Estimates from mergeable sketches, for tables too large to profile exactly every day.

Each function makes one pass and shuffles only fixed-size sketches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import named
from tierlake.functions.numbers import is_finite

# Period label for the rollup's grand total.
OVERALL = "all"


def _period_name(period_column: str) -> Column:
    return (
        F.when(F.grouping(period_column) == 1, OVERALL)
        .otherwise(F.col(period_column))
        .alias("_period")
    )


def estimate_distinct_counts(
    df: DataFrame, period_column: str, columns: Mapping[str, str], precision: int = 14
) -> DataFrame:
    """Return the exact ``row_count`` and approximate non-null distinct counts, per period and overall.

    ``columns`` maps output aliases to the columns to count. The standard error is about
    ``2 ** (-precision / 2)``. The overall estimate merges the per-period HyperLogLog sketches.
    """

    def build_sketch(name: str) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        return F.hll_sketch_agg(
            F.when(named(name).isNotNull(), F.xxhash64(named(name))), precision
        )

    sketches_df = df.groupBy(period_column).agg(
        F.count("*").alias("row_count"),
        *(build_sketch(name).alias(alias) for alias, name in columns.items()),
    )
    merged_df = sketches_df.rollup(period_column).agg(
        _period_name(period_column),
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(alias)).alias(alias)
            for alias in columns
        ),
    )
    return merged_df.filter("row_count > 0").select(
        F.col("_period").alias(period_column), "row_count", *columns
    )


def estimate_quantiles(
    df: DataFrame,
    period_column: str,
    column: str,
    percentiles: Sequence[int] = (25, 50, 75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate percentiles of the finite values, per period and overall.

    The rank error of ``estimate`` is at most ``value_count / accuracy``.
    """
    summary_df = (
        df.filter(is_finite(named(column)))
        .rollup(period_column)
        .agg(
            _period_name(period_column),
            F.count("*").alias("value_count"),
            F.percentile_approx(
                named(column), [pct / 100 for pct in percentiles], accuracy
            ).alias("values"),
        )
    )
    return summary_df.select("_period", "value_count", F.posexplode("values")).select(
        F.col("_period").alias(period_column),
        F.get(F.lit(list(percentiles)), F.col("pos")).alias("pct"),
        "value_count",
        F.col("col").alias("estimate"),
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return a column's most frequent non-null values, with ``estimated_rows`` and ``total_rows``.

    Every value with at least ``min_share`` of the rows is reported, and none with less than half
    of that. The frequent-items sketch keeps its error well below a quarter of ``min_share``,
    regardless of row order.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    top_k = F.call_function(
        "approx_top_k", named(column), F.lit(k), F.lit(max_items_tracked)
    )
    summary_df = df.filter(named(column).isNotNull()).agg(
        top_k.alias("top"), F.count("*").alias("total_rows")
    )
    return (
        summary_df.select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .select(
            F.col("item").alias(column),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
