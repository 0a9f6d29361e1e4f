"""Volume anomaly detection: fit a baseline to a feed's daily row counts and flag outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(df: DataFrame, date_column: str) -> DataFrame:
    """Return ``row_count`` for every date from the earliest to the latest, filling missing dates with 0."""
    counts_df = df.filter(F.col(date_column).isNotNull()).groupBy(date_column).count()
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(date_column).over(Window.orderBy(date_column)), 1),
        F.col(date_column),
    )
    filled_df = counts_df.withColumn("_until", fill_end_date).withColumn(
        "_day", F.explode(F.sequence(date_column, "_until"))
    )
    row_count = F.when(F.col("_day") == F.col(date_column), F.col("count")).otherwise(0)
    return filled_df.select(
        F.col("_day").alias(date_column), row_count.alias("row_count")
    )


def compute_volume_baseline(
    df: DataFrame,
    date_column: str,
    holdout_days: int = 28,
    min_training_days: int = 14,
    rmse_multiplier: float = 3.0,
) -> DataFrame:
    """Return ``row_count``, ``expected_rows`` and ``is_alert`` for each calendar day.

    The model is a least-squares fit with one intercept per weekday and a shared linear trend.
    The last ``holdout_days`` are scored but excluded from training, so an ongoing incident cannot
    bias the baseline. A day triggers an alert if its absolute error exceeds both one row and
    ``rmse_multiplier`` times the training RMSE.

    The table is counted in a single scan; all windows then run over one row per calendar day.
    """
    global_window = Window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekday_window = Window.partitionBy(F.dayofweek(date_column))
    x = F.datediff(date_column, F.max(date_column).over(global_window))
    y = F.col("row_count")

    def mask_holdout(value: Column) -> Column:
        return F.when(F.col("is_training"), value)

    daily_df = (
        daily_counts(df, date_column)
        .withColumn("x", x)
        .withColumn("is_training", F.col("x") <= -holdout_days)
    )
    # Centring on the weekday means removes the intercepts, leaving a regression through the origin.
    mean_x, mean_y = (
        F.avg(mask_holdout(value)).over(weekday_window) for value in (F.col("x"), y)
    )
    centred_df = daily_df.withColumns({"dx": F.col("x") - mean_x, "level": mean_y})
    dx, level = F.col("dx"), F.col("level")
    slope = F.try_divide(
        F.sum(mask_holdout(dx * (y - level))).over(global_window),
        F.sum(mask_holdout(dx * dx)).over(global_window),
    )
    has_enough_history = (
        F.count_if("is_training").over(global_window) >= min_training_days
    )
    fitted_df = centred_df.withColumn(
        "expected_rows", F.when(has_enough_history, level + slope * dx)
    )

    abs_error = F.abs(y - F.col("expected_rows"))
    training_rmse = F.sqrt(
        F.avg(mask_holdout(abs_error * abs_error)).over(global_window)
    )
    is_alert = (abs_error > 1) & (abs_error > rmse_multiplier * training_rmse)
    return fitted_df.select(
        date_column,
        "row_count",
        "is_training",
        "expected_rows",
        is_alert.alias("is_alert"),
    )
