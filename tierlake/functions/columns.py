"""Helpers for handling user-supplied column names and combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a column by its exact name, without interpreting dots or backticks."""
    return F.expr(quoted(name))


def row_hash(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit row hash. Spark skips nulls, so null flags distinguish (x, null) from (null, x)."""
    return f"xxhash64({', '.join(f'{quoted(name)}, {quoted(name)} IS NULL' for name in columns)})"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    labels = (
        F.when(condition, F.lit(label)) for label, condition in conditions.items()
    )
    return F.coalesce(*labels, F.lit(None).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching conditions, or an empty string if none match."""
    return F.concat_ws(
        ",",
        *(F.when(condition, F.lit(label)) for label, condition in conditions.items()),
    )
