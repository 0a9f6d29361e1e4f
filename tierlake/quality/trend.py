"""Store daily check results and detect data quality degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.warehouse import MAIN, Lakehouse, Table
from tierlake.warehouse.transaction import Transaction

_CHECK_KEY_FIELDS = {
    "table_name": S.STRING,
    "check_name": S.STRING,
    "column_name": S.STRING,
}

QUALITY_HISTORY = Table.declare(
    "quality_history",
    {
        S.DELIVERED_ON: S.DATE,
        **_CHECK_KEY_FIELDS,
        "observed": S.LONG,
        "passed": S.BOOLEAN,
    },
    key=[S.DELIVERED_ON, *_CHECK_KEY_FIELDS],
)


def record_results(
    lake: Lakehouse, table_name: str, results_df: DataFrame, branch: str = MAIN
) -> int:
    """Upsert check results per delivery date and return the number of new or changed rows.

    Recording a day again adds no duplicates; changed results replace the existing ones.
    """
    with lake.transaction(branch, f"Record the checks of {table_name}") as transaction:
        return add_results(transaction, table_name, results_df)


def add_results(
    transaction: Transaction, table_name: str, results_df: DataFrame
) -> int:
    """Like ``record_results``, but in an existing transaction, so results are committed with the checked data."""
    incoming_df = results_df.withColumn("table_name", F.lit(table_name)).select(
        *QUALITY_HISTORY.columns
    )
    existing_df = transaction.read(QUALITY_HISTORY)
    return transaction.upsert(
        QUALITY_HISTORY,
        incoming_df.join(existing_df, QUALITY_HISTORY.columns, "left_anti"),
    )


def add_trend_columns(history_df: DataFrame) -> DataFrame:
    """Add ``previous_observed`` and ``degraded``, which flags failed checks whose observed count increased.

    Each run is compared with the latest earlier run, regardless of the gap. Each window partition
    has one row per day.
    """
    check_window = Window.partitionBy(*_CHECK_KEY_FIELDS).orderBy(S.DELIVERED_ON)
    is_degraded = ~F.col("passed") & (F.col("observed") > F.col("previous_observed"))
    return history_df.withColumn(
        "previous_observed", F.lag("observed").over(check_window)
    ).withColumn("degraded", is_degraded.eqNullSafe(True))
