"""NaN-safe predicates for doubles. Spark orders NaN above every number, so ``x > 0`` is true for NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_positive(amount: Column) -> Column:
    """Check whether ``amount`` is greater than zero and not NaN. Return null for null input."""
    return (amount > 0) & ~F.isnan(amount)


def is_finite(amount: Column) -> Column:
    """Check whether ``amount`` is neither NaN nor infinite. Return null for null input."""
    return (amount > float("-inf")) & (amount < float("inf"))
