"""Streaming jobs that keep the bronze, silver and gold layers up to date from orders and customers.

Each stream appends every new latest version of a key to a version log table that is committed with
silver. Written-off orders remain in the log, so a late-arriving older row cannot restore them. The
log also records whether a key exists and in which monthly partition, so a micro-batch appends new
keys and rewrites only the silver files that contain its existing keys. Gold is refreshed
incrementally from the changed rows, without rescanning the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.functions.columns import all_not_null
from tierlake.functions.dates import utc_now
from tierlake.operators.dedup import latest_row_struct
from tierlake.operators.narrowing import KeyFilter
from tierlake.plans import incremental, silver
from tierlake.session import run_concurrently
from tierlake.streaming.runner import StreamJob, get_query_id
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.loading import load
from tierlake.warehouse.transaction import Transaction

Clock = Callable[[], datetime]


def bronze_job(lake: Lakehouse, table: Table, source_df: DataFrame) -> StreamJob:
    """Append each micro-batch to a bronze table; rows missing a required field go to its rejects table."""
    return StreamJob(
        lake,
        table.name,
        source_df,
        S.BRONZE,
        table,
        lambda transaction, batch_df: load(transaction, table, batch_df),
    )


def silver_orders_job(
    lake: Lakehouse, orders: DataFrame, clock: Clock = utc_now
) -> StreamJob:
    """Apply inserts, updates and deletes to silver orders, handling out-of-order versions."""
    return _silver_job(
        lake, S.ORDERS_SILVER.name, {"orders": (silver.ORDERS_BY_MONTH, orders)}, clock
    )


def order_analytics_job(
    lake: Lakehouse, orders: DataFrame, clock: Clock = utc_now
) -> StreamJob:
    """Upsert silver orders and refresh the monthly gold metrics after each micro-batch."""
    return replace(
        _silver_job(
            lake,
            S.ORDER_ANALYTICS.name,
            {"orders": (silver.ORDERS_BY_MONTH, orders)},
            clock,
        ),
        afterwards=lambda: incremental.refresh_order_analytics(lake, clock()),
        others=[(S.GOLD, S.ORDER_ANALYTICS)],
    )


def customer_analytics_job(
    lake: Lakehouse, orders: DataFrame, customers: DataFrame, clock: Clock = utc_now
) -> StreamJob:
    """Upsert both silver tables and refresh the gold customer metrics after each micro-batch.

    An order that arrives before its customer is stored in silver and counted once the customer arrives.
    Both streams run as one query, so the tables have a single writer and a single checkpoint.
    """
    sources = {
        "orders": (silver.ORDERS_BY_MONTH, orders),
        "customers": (silver.CUSTOMERS, customers),
    }
    return replace(
        _silver_job(lake, S.CUSTOMER_ANALYTICS.name, sources, clock),
        afterwards=lambda: incremental.refresh_customer_analytics(lake, clock()),
        others=[(S.SILVER, S.CUSTOMERS_SILVER), (S.GOLD, S.CUSTOMER_ANALYTICS)],
    )


def _silver_job(
    lake: Lakehouse,
    job_name: str,
    sources: Mapping[str, tuple[silver.SilverTransform, DataFrame]],
    clock: Clock,
) -> StreamJob:
    """Build one silver job over the union of all sources, each nested in a struct column named after it."""
    tagged_dfs = (_tag_with_entity(name, *source) for name, source in sources.items())
    stream_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        query_id = get_query_id(lake.spark)
        run_time = clock()

        def upsert_entity(name: str, transform: silver.SilverTransform) -> None:
            updates_df = batch_df.filter(F.col("entity") == name).select(f"{name}.*")
            _upsert(
                lake,
                transaction,
                transform,
                f"{job_name}_seen_{name}",
                updates_df,
                query_id,
                run_time,
            )

        run_concurrently(
            lake.spark,
            *(
                partial(upsert_entity, name, transform)
                for name, (transform, _) in sources.items()
            ),
        )

    return StreamJob(
        lake, job_name, stream_df, S.SILVER, sources["orders"][0].silver, write_batch
    )


def _partition_id(table: Table) -> Column:
    """Return a silver row's partition values as a single string."""
    return F.concat_ws("/", *table.partition_by)


def _tag_with_entity(
    name: str, transform: silver.SilverTransform, df: DataFrame
) -> DataFrame:
    columns = transform.bronze.columns
    return df.filter(all_not_null(columns)).select(
        F.lit(name).alias("entity"), F.struct(*columns).alias(name)
    )


def _get_latest_versions(
    transform: silver.SilverTransform,
    updates_df: DataFrame,
    log_df: DataFrame,
    with_unchanged: bool,
) -> DataFrame:
    """Return the latest version of each key in ``updates_df``, with its last logged partition (``home``), if any."""
    columns = transform.bronze.columns
    version = latest_row_struct([transform.newest_by], columns)
    previous_df = transform.derive(log_df.withColumn("version", version)).select(
        *transform.silver.key,
        F.struct("version", _partition_id(transform.silver).alias("home")).alias(
            "seen"
        ),
    )
    incoming_df = updates_df.select(*transform.silver.key, version.alias("offered"))
    candidates_df = (
        incoming_df.unionByName(previous_df, allowMissingColumns=True)
        .groupBy(*transform.silver.key)
        .agg(F.min("offered").alias("offered"), F.min("seen").alias("seen"))
    )
    incoming = F.col("offered")
    previous = F.col("seen.version")
    selected_df = candidates_df.filter(
        incoming.isNotNull()
        if with_unchanged
        else previous.isNull() | (incoming < previous)
    )
    return selected_df.select(
        F.least(incoming, previous).alias("newest"), "seen.home"
    ).select(*(f"newest.{name}" for name in columns), "home")


def _upsert(
    lake: Lakehouse,
    transaction: Transaction,
    transform: silver.SilverTransform,
    log_name: str,
    updates_df: DataFrame,
    query_id: str,
    run_time: datetime,
) -> None:
    def build_partition_filter(matched_df: DataFrame) -> Column:
        return F.array_contains(
            matched_df.agg(F.collect_set("home")).scalar(), _partition_id(table)
        )

    table = transform.silver
    marker_key = f"files_of_stream:{query_id}"
    version = transaction.version(table)
    is_deleted = ~transform.belongs()
    # The version log reflects silver only if no other job has written to the table.
    is_in_sync = version.marks.get(marker_key) == version.digest

    log_table = Table.holding(
        log_name, updates_df.schema.toNullable().add("home", S.STRING)
    )
    if transaction.version(log_table).marks.get("stream") != query_id:
        transaction.truncate(log_table)
        transaction.mark(log_table, "stream", query_id)
    log_version = transaction.version(log_table)
    log_df = transaction.read(log_table)
    if log_version.parts:
        log_df = KeyFilter(updates_df, table.key).apply(log_df)
    transaction.append(
        log_table,
        _get_latest_versions(
            transform, updates_df, log_df, with_unchanged=not is_in_sync
        ),
    )
    latest_df = lake.store.read_parts(
        log_table, transaction.version(log_table).parts_not_in(log_version)
    )

    cleaned_df = transform.clean(latest_df, run_time, "home")
    if is_in_sync or not version.parts:
        transaction.upsert(
            table,
            cleaned_df,
            is_deleted,
            F.col("home").isNull(),
            build_partition_filter,
            stamps=["processed_at"],
        )
        transaction.mark(table, marker_key, transaction.version(table).digest)
    else:
        transaction.upsert(table, cleaned_df, is_deleted, stamps=["processed_at"])
    incremental.quarantine_new_rejects(transaction, transform, cleaned_df)
