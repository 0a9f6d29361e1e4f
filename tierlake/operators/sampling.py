"""Deterministic sampling that is reproducible across runs and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import named
from tierlake.functions.draws import uniform
from tierlake.operators.skew import SALT_COLUMN, hash_salt

# Spark applies a rank limit within each task before the shuffle only up to this threshold.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample a ``fraction`` of the non-null keys and return all of their rows.

    Selection depends only on the key and the seed, so tables sampled with the same seed can
    still be joined.
    """
    return df.filter(
        named(key).isNotNull() & (uniform(seed, "key", named(key)) < fraction)
    )


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement. Smaller groups are returned in full.

    ``id_column`` must be unique. Large groups are reduced in parallel before the final shuffle:
    per task for small samples, and per salt bucket for larger ones.
    """
    sort_keys = uniform(seed, "row", named(id_column)), named(id_column)

    def take_top_n(candidates_df: DataFrame, *partition_columns: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*map(named, partition_columns)).orderBy(*sort_keys)
        )
        return (
            candidates_df.withColumn("_rank", rank)
            .filter(F.col("_rank") <= size)
            .drop("_rank")
        )

    if size > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = take_top_n(
            df.withColumn(SALT_COLUMN, hash_salt(named(id_column))),
            group_column,
            SALT_COLUMN,
        ).drop(SALT_COLUMN)
    return take_top_n(df, group_column)
