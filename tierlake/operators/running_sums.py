"""Incremental per-group counts and sums that support exact retraction.

Subtracting from a floating-point sum leaves rounding error: adding and then retracting 1e300 loses
all other amounts. To avoid this, amounts are bucketed into magnitude bands and summed as decimals,
so a retraction exactly reverses the original addition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

SUM_TYPE = DecimalType(38, 18)

# Aggregation state stored per group.
SUM_COLUMNS = {"band": IntegerType(), "row_count": LongType(), "band_sum": SUM_TYPE}

_BAND_BITS = 16
_INFINITE_BAND = 1024 // _BAND_BITS


def net_change(
    removed_df: DataFrame, added_df: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Return per-group ``SUM_COLUMNS`` deltas: ``added_df`` minus ``removed_df``. Amounts must be positive."""
    amount = F.col(amount_column)
    band = F.greatest(
        F.floor(F.least(F.log2(amount) / _BAND_BITS, F.lit(_INFINITE_BAND))),
        F.lit(1 - _INFINITE_BAND),
    )
    # Cap finite amounts, because log2 of the largest doubles rounds up into the infinity band.
    band = F.when(amount == float("inf"), band).otherwise(
        F.least(band, F.lit(_INFINITE_BAND - 1))
    )
    scaled = F.nanvl(amount / _band_scale(band), F.lit(1.0)).cast("decimal(24,18)")

    def build_deltas(df: DataFrame, sign: int) -> DataFrame:
        values = (band.cast("int"), F.lit(sign), scaled if sign > 0 else -scaled)
        return df.select(
            *keys, *(value.alias(name) for value, name in zip(values, SUM_COLUMNS))
        )

    return merge_sums(
        build_deltas(removed_df, -1).union(build_deltas(added_df, 1)), keys
    )


def merge_sums(
    sums_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial sums by group and band, dropping rows whose count and sum both net to zero."""
    merged_df = sums_df.groupBy(*keys, "band").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("band_sum").cast(SUM_TYPE).alias("band_sum"),
        *extra_aggregates,
    )
    return merged_df.filter("row_count <> 0 OR band_sum <> 0")


def total() -> Column:
    """Return an aggregate expression that sums a group's amounts across its bands."""
    return F.sum(F.col("band_sum").cast("double") * _band_scale(F.col("band")))


def _band_scale(band: Column) -> Column:
    return F.pow(F.lit(2.0), band * _BAND_BITS)
