"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.columns import quoted


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. ``F.lit`` alone would interpret ``timestamp`` in the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days_after(start: date, days: Column) -> Column:
    """Add a whole number of days to ``start`` and return midnight on that date."""
    return F.date_add(F.lit(start), days.cast("int")).cast("timestamp_ntz")


def is_date_in(column: str, dates: Collection[date | None]) -> Column:
    """Check whether ``column`` is in ``dates``, using literals to allow data skipping. Never returns null."""
    quoted_column = quoted(column)
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day is not None)
    predicate = (
        f"{quoted_column} IS NOT NULL AND {quoted_column} IN ({date_literals})"
        if date_literals
        else "false"
    )
    return F.expr(
        f"{quoted_column} IS NULL OR {predicate}" if None in dates else predicate
    )


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract ``year``, ``month`` (1-12) and ``quarter`` (1-4)."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "quarter": F.quarter(timestamp),
    }


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year, month)
