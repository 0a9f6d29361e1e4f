"""Data quality checks defined as aggregate expressions, so a whole suite runs in one table scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierlake.errors import QualityGateError
from tierlake.functions.columns import all_of, named
from tierlake.operators.profile import distinct_count, null_count, stack_aggregates

WHOLE_ROW = "*"


@dataclass(frozen=True, eq=False)
class Check:
    """An aggregate count and the inclusive bounds it must fall within to pass."""

    name: str
    column: str
    observed: Column
    at_least: int = 0
    at_most: int | None = 0

    def passes(self) -> Column:
        meets_minimum = self.observed >= self.at_least
        return (
            meets_minimum
            if self.at_most is None
            else meets_minimum & (self.observed <= self.at_most)
        )


class Bounds(NamedTuple):
    """An inclusive range for a value; None means unbounded."""

    value: Column
    low: float | None = None
    high: float | None = None

    def is_below(self) -> Column:
        return F.lit(False) if self.low is None else self.value < self.low

    def is_above(self) -> Column:
        """Test whether the value exceeds the range. NaN always does, even without an upper bound."""
        is_nan = F.isnan(self.value.cast("double"))
        return is_nan if self.high is None else is_nan | (self.value > self.high)

    def is_outside(self) -> Column:
        """Test whether the value is out of range. Never true for null, which the not-null check handles."""
        return self.is_below() | self.is_above()


def has_rows(minimum: int = 1) -> Check:
    return Check("row_count", WHOLE_ROW, F.count("*"), at_least=minimum, at_most=None)


def no_nulls(column: str) -> Check:
    return Check("no_nulls", column, null_count(named(column)))


def unique(column: str) -> Check:
    """Check for duplicates, measured as row count minus distinct count. Null counts as one value."""
    return Check("unique", column, F.count("*") - distinct_count(named(column)))


def in_range(column: str, low: float | None = None, high: float | None = None) -> Check:
    return Check(
        "range", column, F.count_if(Bounds(named(column), low, high).is_outside())
    )


def max_length(column: str, limit: float | None) -> Check:
    """Check for values longer than ``limit`` code points."""
    return Check(
        "max_length",
        column,
        F.count_if(Bounds(F.char_length(named(column)), high=limit).is_above()),
    )


def castable_to(column: str, data_type: str) -> Check:
    """Check for values that cannot be cast to ``data_type``."""
    return Check(
        "type",
        column,
        F.count(named(column)) - F.count(named(column).try_cast(data_type)),
    )


def no_rows_match(name: str, condition: Column, column: str = WHOLE_ROW) -> Check:
    """Check that no rows match ``condition``."""
    return Check(name, column, F.count_if(condition))


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and ``by`` group, with ``observed``, ``passed`` and ``report_passed``.

    ``report_passed`` is true if the whole suite passed. A failed check never stops the others.
    """
    all_passed = all_of(check.passes() for check in checks)
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            check.observed.cast("bigint").alias("observed"),
            check.passes().alias("passed"),
            all_passed.alias("report_passed"),
        )
        for check in checks
    ]
    return stack_aggregates(df, results, by)


def quality_report(
    df: DataFrame, checks: Sequence[Check], table_name: str
) -> DataFrame:
    """Run the checks and return their results with a ``table_name`` column."""
    return run_checks(df, checks).select(F.lit(table_name).alias("table_name"), "*")


def enforce_checks(df: DataFrame, checks: Sequence[Check], subject: str) -> list[Row]:
    """Run the checks and return their results, or raise ``QualityGateError`` listing every failure."""
    results = run_checks(df, checks).collect()
    if failures := [
        f"{r.check_name}({r.column_name}) = {r.observed}"
        for r in results
        if not r.passed
    ]:
        raise QualityGateError(f"{subject} failed its checks: {', '.join(failures)}")
    return results


def range_report(df: DataFrame, ranges: Mapping[str, Bounds]) -> DataFrame:
    """Count below-range, above-range and null values for each named range. Nulls never fail the check."""
    return stack_aggregates(
        df,
        [
            F.struct(
                F.lit(name).alias("check_name"),
                F.count_if(bounds.is_below()).alias("below_count"),
                F.count_if(bounds.is_above()).alias("above_count"),
                null_count(bounds.value).alias("null_count"),
                (F.count_if(bounds.is_outside()) == 0).alias("passed"),
            )
            for name, bounds in ranges.items()
        ],
    )
