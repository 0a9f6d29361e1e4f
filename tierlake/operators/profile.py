"""Exact column profiling statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tierlake.functions.columns import named
from tierlake.functions.numbers import is_finite
from tierlake.operators.ordering import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_STATISTIC_TYPES = {
    **dict.fromkeys(("mean", "std", "min_value", *QUARTILES, "max_value"), "double"),
    **dict.fromkeys(("min_text", "max_text"), "string"),
    **dict.fromkeys(("min_time", "max_time"), "timestamp_ntz"),
}


def null_count(column: Column) -> Column:
    return F.count("*") - F.count(column)


def distinct_count(column: Column) -> Column:
    """Return the exact distinct count, treating null as one value."""
    return F.count_distinct(column) + (null_count(column) > 0).cast("bigint")


def all_rows_satisfy(condition: Column) -> Column:
    """Return whether all rows satisfy ``condition``, ignoring nulls. True for empty input."""
    return F.coalesce(F.bool_and(condition), F.lit(True))


def stack_aggregates(
    df: DataFrame, agg_structs: Sequence[Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute several structs of aggregates in one pass and return each as a row."""
    return (
        df.groupBy(*group_by)
        .agg(F.array(*agg_structs).alias("_records"))
        .select(*group_by, F.inline("_records"))
    )


def column_counts(df: DataFrame) -> DataFrame:
    """Return the row count, null count and distinct count for each column."""
    return stack_aggregates(
        df,
        [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                null_count(named(name)).alias("null_count"),
                distinct_count(named(name)).alias("distinct_count"),
            )
            for name in df.columns
        ],
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and ``row_share`` for each distinct value, including null."""
    counts_df = df.groupBy(named(column)).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "row_share", F.col("row_count") / df.agg(F.count("*")).scalar()
    )


def describe(df: DataFrame) -> DataFrame:
    """Return counts, min and max per column, plus mean, stddev and exact quartiles for numeric columns.

    NaN and infinite values are counted but excluded from the other statistics. Statistics that
    do not apply to a column are null.
    """
    agg_structs = []
    for field in df.schema:
        column = named(field.name)
        statistics = _build_stat_aggregates(df, column, field.dataType)
        agg_structs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(column).alias("value_count"),
                null_count(column).alias("null_count"),
                *(
                    statistics.get(name, F.lit(None)).cast(data_type).alias(name)
                    for name, data_type in _STATISTIC_TYPES.items()
                ),
            )
        )
    return stack_aggregates(df, agg_structs)


def _build_stat_aggregates(
    df: DataFrame, column: Column, data_type: DataType
) -> dict[str, Column]:
    if isinstance(data_type, NumericType):
        finite = F.when(is_finite(column.cast("double")), column.cast("double"))
        quartiles = exact_quantiles(df, finite, list(QUARTILES.values()))
        return {
            "mean": F.avg(finite),
            "std": F.stddev_samp(finite),
            "min_value": F.min(finite),
            "max_value": F.max(finite),
            **dict(zip(QUARTILES, map(F.lit, quartiles))),
        }
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return {"min_time": F.min(column), "max_time": F.max(column)}
    if isinstance(data_type, (StringType, BooleanType)):
        return {"min_text": F.min(column), "max_text": F.max(column)}
    return {}
