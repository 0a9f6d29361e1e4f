"""Running data quality metrics per delivery date, computed from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.functions.columns import all_of
from tierlake.streaming.runner import StreamJob, batch_timestamp
from tierlake.warehouse import MAIN, Lakehouse, Table
from tierlake.warehouse.transaction import Transaction

_NULL_COUNT_COLUMNS = {
    "null_order_ids": "order_id",
    "null_customer_ids": "customer_id",
    "null_amounts": "total_amount",
}
_VIOLATION_METRICS = [*_NULL_COUNT_COLUMNS, "duplicate_rows"]

DELIVERY_QUALITY = Table.declare(
    "delivery_quality",
    {
        S.DELIVERED_ON: S.DATE,
        **dict.fromkeys(["row_count", *_VIOLATION_METRICS], S.LONG),
        "passed": S.BOOLEAN,
    },
    key=[S.DELIVERED_ON],
)


def delivery_quality_job(
    lake: Lakehouse, orders: DataFrame, branch: str = MAIN
) -> StreamJob:
    """Maintain exact counts of rows, null IDs and amounts, and duplicate order IDs per delivery date.

    A single aggregation holds two kinds of state: the running counts per day, and the first and last
    micro-batch in which each of that day's order IDs appeared. An ID is new if and only if both are
    the same micro-batch. Unlike ``dropDuplicates``, this pre-aggregates hot keys before the shuffle.
    """
    is_day = F.col("is_day")
    exploded_df = orders.select(
        "*",
        batch_timestamp().alias("piece"),
        F.explode(F.lit([True, False])).alias("is_day"),
    )
    state_df = exploded_df.groupBy(
        S.DELIVERED_ON, is_day, F.when(~is_day, F.col("order_id")).alias("id")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.col(column).isNull()).alias(name)
            for name, column in _NULL_COUNT_COLUMNS.items()
        ),
        (F.min("piece") == F.max("piece")).alias("is_new"),
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        counters = ["row_count", *_NULL_COUNT_COLUMNS]
        updates_df = batch_df.select(
            S.DELIVERED_ON,
            *(F.when(is_day, F.col(name)).alias(name) for name in counters),
            (~is_day & F.col("is_new")).cast("bigint").alias("ids"),
        )
        existing_df = transaction.read(DELIVERY_QUALITY).select(
            S.DELIVERED_ON,
            *counters,
            (F.col("row_count") - F.col("duplicate_rows")).alias("ids"),
        )
        # Running counts never decrease, so the maximum is the latest value.
        daily_df = (
            updates_df.unionByName(existing_df)
            .groupBy(S.DELIVERED_ON)
            .agg(
                *(F.max(name).alias(name) for name in counters),
                (F.max("row_count") - F.sum("ids")).alias("duplicate_rows"),
            )
        )
        transaction.replace(
            DELIVERY_QUALITY,
            daily_df.withColumn(
                "passed", all_of(F.col(n) == 0 for n in _VIOLATION_METRICS)
            ),
        )

    return StreamJob(
        lake,
        DELIVERY_QUALITY.name,
        state_df,
        branch,
        DELIVERY_QUALITY,
        write_batch,
        output_mode="update",
    )
