"""One sort order that keeps rows together which are close in several columns at once.

Each column is first scaled to its rank, so that every type, and any skew or outlier, fills the axis
evenly. The ranks are then mapped to their position on a Hilbert curve. Unlike a Z-order it never jumps,
so any run of sorted rows covers a narrow range of every column. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tierlake.functions.columns import named, quoted, sql_text

# Each axis has at most two to the power of this many steps.
AXIS_BITS = 10

_SAMPLES_PER_STEP = 32

# Texts are ranked by this many characters. It bounds the borders, and only ever costs some locality.
_SORT_PREFIX_LENGTH = 64


def with_curve_position(
    rows: DataFrame,
    columns: Sequence[str],
    size: int,
    name: str = "_curve",
    bits: int = AXIS_BITS,
) -> DataFrame:
    """Add each row's position on a Hilbert curve through the ranks of ``columns``. ``rows`` has ``size`` rows.

    Nulls rank first and NaN last. The ranks come from a sample of bounded size, which decides how
    even the order is and nothing else.
    """
    bits = min(bits, 63 // len(columns))
    keys = [_sort_key(rows, column) for column in columns]
    ranks = [
        _rank(key, borders, bits)
        for key, borders in zip(
            keys, _compute_quantile_boundaries(rows, keys, size, 1 << bits)
        )
    ]
    return with_hilbert_index(rows, ranks, bits, name)


def with_hilbert_index(
    rows: DataFrame, axes: Sequence[Column], bits: int, name: str
) -> DataFrame:
    """Add the Hilbert index of the cell whose coordinates, each of ``bits`` bits, are ``axes``.

    This is the transform of Skilling, "Programming the Hilbert curve" (2004). From the highest bit
    down, each axis mirrors the lower bits of the first axis or swaps them with its own. The interleaved
    bits are then the Gray code of the index.
    """
    x = [f"{name}_{number}" for number in range(len(axes))]
    turned = rows.select(
        F.struct("*").alias("row"),
        *(axis.cast("bigint").alias(own) for axis, own in zip(axes, x)),
    )
    for bit in reversed(range(1, bits)):
        lower = (1 << bit) - 1
        for own in x:
            is_set = f"getbit({own}, {bit}) = 1"
            differing = f"(({x[0]} ^ {own}) & {lower})"
            steps = {
                own: f"{own} ^ IF({is_set}, 0, {differing})",
                x[0]: f"{x[0]} ^ IF({is_set}, {lower}, {differing})",
            }
            turned = turned.selectExpr(
                "row", *(f"{steps.get(axis, axis)} AS {axis}" for axis in x)
            )
    places = (
        (own, bit, bit * len(x) + later)
        for later, own in enumerate(reversed(x))
        for bit in range(bits)
    )
    code = " | ".join(
        f"shiftleft(shiftright({own}, {bit}) & 1, {place})"
        for own, bit, place in places
    )
    turned = turned.selectExpr("row", f"{code} AS code")
    for shift in (1, 2, 4, 8, 16, 32):
        turned = turned.selectExpr("row", f"code ^ shiftright(code, {shift}) AS code")
    return turned.selectExpr("row.*", f"code AS {quoted(name)}")


def _sort_key(rows: DataFrame, column: str) -> Column:
    is_long = isinstance(rows.schema[column].dataType, (StringType, BinaryType))
    return (
        F.substring(named(column), 1, _SORT_PREFIX_LENGTH) if is_long else named(column)
    )


def _compute_quantile_boundaries(
    rows: DataFrame, keys: Sequence[Column], size: int, steps: int
) -> list[Column]:
    """For each key, a literal array of the ascending values that cut it into ``steps`` parts of equal size."""
    wanted = steps * _SAMPLES_PER_STEP
    sample = rows.select(*(key.alias(f"_{n}") for n, key in enumerate(keys))).sample(
        min(wanted / max(size, 1), 1.0), 0
    )
    values = sample.agg(
        *(F.sort_array(F.collect_list(own)).alias(own) for own in sample.columns)
    )
    cuts = "array_compact(transform(sequence(1, {steps} - 1), n -> string(get({own}, int(n * size({own}) / {steps})))))"
    texts = values.selectExpr(
        *(cuts.format(steps=steps, own=own) for own in sample.columns)
    ).first()
    listed = (F.expr(f"array({', '.join(map(sql_text, own))})") for own in texts)
    return [
        borders.cast(ArrayType(field.dataType))
        for borders, field in zip(listed, sample.schema)
    ]


def _rank(key: Column, borders: Column, bits: int) -> Column:
    """The number of ``borders`` below ``key``, by binary search."""
    halves = F.lit([1 << bit for bit in reversed(range(bits))])
    return F.aggregate(
        halves,
        F.lit(0),
        lambda at, n: F.when(F.get(borders, at + n - 1) < key, at + n).otherwise(at),
    )
