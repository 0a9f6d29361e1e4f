"""Add group-level aggregates to each row, using salting to handle skewed keys.

A window or join on the group key sends the whole group to one task. Instead, each group is split
into salt buckets. Partial aggregates are computed per bucket, merged per group, and joined back on
the group key and salt, so a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COLUMN = "_lane"
NUM_SALTS = 1024

# An aggregate function that can merge its own partial results (min, max, sum), and its input column.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def hash_salt(row_id: Column) -> Column:
    """Compute a salt by hashing ``row_id``, which should distinguish rows within a group."""
    return F.pmod(F.xxhash64(row_id), F.lit(NUM_SALTS))


def aggregate_with_salt(
    rows: DataFrame, keys: Sequence[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Return one row per group and salt, with aggregates computed over the whole group.

    ``rows`` must contain ``SALT_COLUMN``.
    """
    group_window = Window.partitionBy(*keys)
    partial_df = rows.groupBy(*keys, SALT_COLUMN).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    return partial_df.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column,
    output_filter: Column | None = None,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add one column per group aggregate. Rows with a null key match no group and get nulls.

    ``output_filter`` restricts the returned rows; the aggregates are still computed over all rows.
    """
    salted_df = rows.withColumn(SALT_COLUMN, salt)
    filtered_df = (
        salted_df if output_filter is None else salted_df.filter(output_filter)
    )
    return filtered_df.join(
        aggregate_with_salt(salted_df, keys, **aggregates), [*keys, SALT_COLUMN], "left"
    ).drop(SALT_COLUMN)
