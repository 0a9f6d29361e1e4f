"""Deterministic random draws.

``F.rand(seed)`` depends on partitioning, so its output can vary across clusters and task
retries. These draws instead hash the seed, a name for the draw and the row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, name: str, row_key: Column) -> Column:
    """Return a uniformly distributed double in [0, 1). Draws with different names are independent."""
    bits = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(name), row_key)
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(1 << _MANTISSA_BITS)


def uniform_to_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def choice(draw: Column, options: Sequence[str]) -> Column:
    """Map a uniform draw to one of ``options``."""
    return F.element_at(
        F.lit(list(options)), uniform_to_int(draw, 1, len(options)).cast("int")
    )
