"""Distribution drift detection for numeric columns, comparing each delivery with the preceding weeks.

Each delivery is scanned once to build a KLL sketch of a few kilobytes (Karnin, Lang and Liberty, "Optimal
quantile approximation in streams", 2016). A day's baseline is built by merging the stored sketches of
the preceding days. The two are compared using the Kolmogorov-Smirnov distance: the maximum absolute
difference between their empirical CDFs.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.functions.columns import named
from tierlake.functions.dates import is_date_in
from tierlake.functions.numbers import is_finite
from tierlake.warehouse import MAIN, Lakehouse, Table

log = logging.getLogger(__name__)

DATE_COLUMN = S.DELIVERED_ON

_SERIES_COLUMNS = {"table_name": S.STRING, "column_name": S.STRING}

SKETCHES = Table.declare(
    "delivery_sketches",
    {**_SERIES_COLUMNS, DATE_COLUMN: S.DATE, "value_count": S.LONG, "sketch": S.BINARY},
    key=[*_SERIES_COLUMNS, DATE_COLUMN],
)
DRIFT_HISTORY = Table.declare(
    "drift_history",
    {
        **_SERIES_COLUMNS,
        DATE_COLUMN: S.DATE,
        **dict.fromkeys(("value_count", "baseline_count"), S.LONG),
        "distance": S.DOUBLE,
        **dict.fromkeys(("drifted", "shift_start"), S.BOOLEAN),
    },
    key=[*_SERIES_COLUMNS, DATE_COLUMN],
    optional=["distance"],
)

# At this accuracy a sketch's rank error is below 0.004, and sampling this many evenly spaced quantiles
# adds 0.001. The estimated distance is therefore within 0.01 of the exact value with 99% confidence.
_SKETCH_ACCURACY = 800
_NUM_QUANTILES = 500


@dataclass(frozen=True)
class DriftRule:
    """Drift settings: a day has drifted if its distance exceeds ``allowance + critical * sqrt(1/n + 1/m)``.

    Here n and m are the value counts of the day and its baseline. The second term is the critical
    value at a significance level of 0.001. The first covers the sketch error and prevents large
    deliveries from alerting on negligible differences.
    """

    baseline_days: int = 28
    allowance: float = 0.02
    critical: float = 1.95


def record_drift(
    lake: Lakehouse,
    table_name: str,
    df: DataFrame,
    column: str,
    rule: DriftRule = DriftRule(),
    branch: str = MAIN,
) -> list[date]:
    """Record sketches and drift results for new deliveries in ``df``, and return the drift onset dates.

    Only finite values are used, and a day without any gets no drift result. An onset is a drifted day
    whose previous evaluated day had not drifted. The scan skips recorded days and their results never
    change, so only pass complete deliveries. Sketches and results are written in a single commit.
    """
    series_columns = dict(zip(_SERIES_COLUMNS, map(F.lit, (table_name, column))))
    with lake.transaction(
        branch, f"Record the distribution of {table_name}.{column}"
    ) as transaction:

        def read_series(table: Table) -> DataFrame:
            return _filter_series(transaction.read(table), table_name, column)

        is_new = _is_date_not_in(_collect_dates(read_series(SKETCHES)))
        if not transaction.append(
            SKETCHES,
            build_daily_sketches(df.filter(is_new), column).withColumns(series_columns),
        ):
            return []
        results_df = _with_drift_onsets(
            detect_daily_drift(read_series(SKETCHES), is_new, rule),
            read_series(DRIFT_HISTORY),
        )
        transaction.append(DRIFT_HISTORY, results_df.withColumns(series_columns))
        onset_dates = _collect_dates(
            read_series(DRIFT_HISTORY).filter(is_new & F.col("shift_start"))
        )
    if onset_dates:
        log.error(
            "%s.%s: the distribution shifted on %s",
            table_name,
            column,
            ", ".join(map(str, onset_dates)),
        )
    return onset_dates


def drift_history(
    lake: Lakehouse, table_name: str, column: str, branch: str = MAIN
) -> DataFrame:
    """Return ``value_count``, ``baseline_count``, ``distance``, ``drifted`` and ``shift_start`` per recorded day."""
    return _filter_series(lake.read_or_empty(DRIFT_HISTORY, branch), table_name, column)


def build_daily_sketches(df: DataFrame, column: str) -> DataFrame:
    """Return the daily ``value_count`` and ``sketch`` of finite values, using partial aggregation in each task."""
    number = named(column).cast("double")
    finite_value = F.when(is_finite(number), number + 0.0)
    sketch = F.kll_sketch_agg_double(finite_value, _SKETCH_ACCURACY)
    return df.groupBy(DATE_COLUMN).agg(
        F.count(finite_value).alias("value_count"), sketch.alias("sketch")
    )


def detect_daily_drift(
    sketches_df: DataFrame, date_filter: Column, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Return ``baseline_count``, ``distance`` (null without a baseline) and ``drifted`` for each matching day."""
    non_empty_df = sketches_df.filter("value_count > 0")
    following_dates = F.explode(
        F.sequence(
            F.date_add(DATE_COLUMN, 1), F.date_add(DATE_COLUMN, rule.baseline_days)
        )
    )
    baselines_df = (
        non_empty_df.withColumn(DATE_COLUMN, following_dates)
        .filter(date_filter)
        .groupBy(DATE_COLUMN)
        .agg(
            F.sum("value_count").alias("baseline_count"),
            F.kll_merge_agg_double("sketch", _SKETCH_ACCURACY).alias("baseline"),
        )
    )
    distance = F.when(
        F.col("baseline").isNotNull(), _ks_distance(F.col("sketch"), F.col("baseline"))
    )
    distances_df = (
        non_empty_df.filter(date_filter)
        .join(baselines_df, DATE_COLUMN, "left")
        .withColumn("distance", distance)
    )
    threshold = rule.allowance + rule.critical * F.sqrt(
        1 / F.col("value_count") + 1 / F.col("baseline_count")
    )
    return distances_df.select(
        DATE_COLUMN,
        "value_count",
        F.coalesce("baseline_count", F.lit(0)).alias("baseline_count"),
        "distance",
        (F.col("distance") > threshold).eqNullSafe(True).alias("drifted"),
    )


def _ks_distance(left: Column, right: Column) -> Column:
    """Estimate the maximum CDF difference from both sketches' sorted quantiles, measuring between distinct values."""
    ranks = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES))})"
    )

    def build_cdf_steps(sketch: Column, sign: int) -> Column:
        quantiles = F.kll_sketch_get_quantile_double(sketch, ranks)
        return F.transform(
            quantiles,
            lambda value: F.struct(value.alias("value"), F.lit(sign).alias("side")),
        )

    def build_state(value: Column, cdf_diff: Column, max_diff: Column) -> Column:
        return F.struct(
            value.alias("value"), cdf_diff.alias("lead"), max_diff.alias("widest")
        )

    def update_state(acc: Column, step: Column) -> Column:
        max_diff = F.greatest(
            acc["widest"], F.when(step["value"] > acc["value"], F.abs(acc["lead"]))
        )
        return build_state(step["value"], acc["lead"] + step["side"], max_diff)

    initial_state = build_state(F.lit(None).cast("double"), F.lit(0), F.lit(0))
    return (
        F.aggregate(
            F.sort_array(
                F.concat(build_cdf_steps(left, 1), build_cdf_steps(right, -1))
            ),
            initial_state,
            update_state,
        )["widest"]
        / _NUM_QUANTILES
    )


def _with_drift_onsets(results_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``shift_start`` to the new results. The window stays small, with one row per calendar day."""
    combined_df = results_df.unionByName(history_df, allowMissingColumns=True)
    previous_drifted = F.lag("drifted", 1, False).over(
        Window.partitionBy(F.col(DATE_COLUMN).isNull()).orderBy(DATE_COLUMN)
    )
    new_df = combined_df.withColumn(
        "starts", F.col("drifted") & ~previous_drifted
    ).filter("shift_start IS NULL")
    return new_df.withColumn("shift_start", F.col("starts")).drop("starts")


def _filter_series(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return df.filter(
        (F.col("table_name") == table_name) & (F.col("column_name") == column)
    ).drop(*_SERIES_COLUMNS)


def _collect_dates(df: DataFrame) -> list[date]:
    return sorted(day for (day,) in df.select(DATE_COLUMN).collect())


def _is_date_not_in(dates: Collection[date]) -> Column:
    """Build a predicate excluding ``dates``, expressed as two ranges plus the gaps to allow data skipping."""
    if not dates:
        return F.col(DATE_COLUMN).isNotNull()
    min_date, max_date = min(dates), max(dates)
    gaps = {
        min_date + timedelta(offset) for offset in range((max_date - min_date).days)
    }.difference(dates)
    return (
        (F.col(DATE_COLUMN) < min_date)
        | (F.col(DATE_COLUMN) > max_date)
        | is_date_in(DATE_COLUMN, gaps)
    )
