"""Incremental refresh of silver and gold, with cost proportional to the changed data.

Silver rows retain their raw values from before cleaning, and a side table stores the few keys whose
latest version was dropped. New rows can therefore be merged without reading older bronze files, and
only silver files that contain a changed key are rewritten. Gold maintains running sums, updated
from the changed silver rows alone. Each step commits independently and records its progress,
so it is idempotent, can be restarted, and produces the same result as a full rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.functions.columns import all_not_null
from tierlake.functions.dates import timestamp_ntz_literal
from tierlake.operators import running_sums
from tierlake.operators.dedup import get_latest_per_key, latest_row_struct
from tierlake.operators.diff import changed_rows
from tierlake.operators.narrowing import KeyFilter, DuplicateKeyFilter
from tierlake.plans import silver
from tierlake.plans.bronze import layer_transaction
from tierlake.plans.lineage import (
    PendingChanges,
    get_pending_changes,
    record_sources,
    pin_source,
)
from tierlake.scratch import materialized
from tierlake.session import run_concurrently
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.changes import get_before_after_values, read_change_feed
from tierlake.warehouse.loading import rejects_table_name, with_missing_fields
from tierlake.warehouse.parts import FILE
from tierlake.warehouse.transaction import Transaction, to_row_struct

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, str] | None

# Minimum number of new keys to write to separate files. Smaller batches go into files already being rewritten.
BULK_KEYS = 100_000

# Maximum ratio of stored to incoming rows at which a bulk load justifies shuffling the stored key hashes.
STORED_PER_BULK_ROW = 8


def dropped_table(refinement: silver.SilverTransform) -> Table:
    """Return the side table that stores the latest raw version of each key excluded from silver."""
    return replace(
        refinement.bronze,
        name=f"{refinement.silver.name}_dropped",
        key=refinement.silver.key,
    )


def refresh_silver(
    lake: Lakehouse,
    refinement: silver.SilverTransform,
    run_time: datetime,
    marks: CommitMetadata = None,
) -> None:
    """Merge new bronze rows into silver, as inserts, updates and deletes in one commit.

    A late-arriving older row neither overwrites a newer one nor restores a dropped order. Keys with
    rows deleted from bronze are recomputed from bronze; all keys are recomputed if another job has
    written to silver. Once bronze tracks each row's source file, silver does too.
    """
    lake.create_branch(S.SILVER)
    source = pin_source(lake, refinement.bronze, S.BRONZE)
    refinement = _with_raw_columns(refinement, source.version.table)
    table = refinement.silver
    side_table = dropped_table(refinement)
    pending = get_pending_changes(lake, side_table, S.SILVER, source)
    last_digest = lake.marks(side_table, S.SILVER).get("silver")
    is_in_sync = (
        lake.has_table(table, S.SILVER)
        and lake.version(table, S.SILVER).digest == last_digest
    )
    if (
        is_in_sync
        and pending.is_empty
        and set(table.tracking) <= set(lake.version(table, S.SILVER).table.tracking)
    ):
        return
    with lake.transaction(S.SILVER, f"Merge new rows into {table.name}") as transaction:
        if not (
            transaction.version(table).parts or transaction.version(side_table).parts
        ):
            _run_initial_load(transaction, refinement, source.read(), run_time)
        elif not is_in_sync:
            existing_dfs = [
                transaction.read(target, with_file=True)
                for target in (table, side_table)
            ]
            _upsert_latest_versions(
                transaction, refinement, source.read(), *existing_dfs, False, run_time
            )
        elif pending.only_gained and _is_bulk_load(
            added_df := pending.rows()[1], transaction.read(table)
        ):
            existing_dfs = [
                transaction.read(target, with_file=True)
                for target in (table, side_table)
            ]
            with _build_duplicate_filter(
                [added_df, *existing_dfs], table.key
            ) as duplicate_filter:
                candidate_dfs = map(
                    duplicate_filter.repeated, (added_df, *existing_dfs)
                )
                _upsert_latest_versions(
                    transaction,
                    refinement,
                    *candidate_dfs,
                    True,
                    run_time,
                    lone=duplicate_filter.lone(added_df),
                )
        else:
            removed_df, added_df = pending.rows()
            key_filter = KeyFilter(
                added_df if pending.only_gained else removed_df.union(added_df),
                table.key,
            )
            existing_dfs = [
                _read_candidate_rows(transaction, table, key_filter),
                key_filter.apply(transaction.read(side_table, with_file=True)),
            ]
            incoming_df = (
                added_df if pending.only_gained else key_filter.apply(source.read())
            )
            _upsert_latest_versions(
                transaction,
                refinement,
                incoming_df,
                *existing_dfs,
                pending.only_gained,
                run_time,
            )
        record_sources(transaction, table, [source], marks)
        record_sources(
            transaction,
            side_table,
            [source],
            {"silver": transaction.version(table).digest},
        )


def quarantine_new_rejects(
    transaction: Transaction, refinement: silver.SilverTransform, cleaned: DataFrame
) -> None:
    """Append cleaned rows that lack a required value to the rejects table, skipping those already quarantined."""
    if not refinement.quarantine:
        return
    table = refinement.silver
    incomplete_df = cleaned.filter(refinement.keep() & ~all_not_null(table.required))
    rejected_df = with_missing_fields(table, incomplete_df.select(*table.required))
    rejects_table = Table.holding(rejects_table_name(table), rejected_df.schema)
    existing_df = transaction.read(rejects_table)
    transaction.append(
        rejects_table,
        rejected_df.join(existing_df, refinement.bronze.required, "left_anti"),
    )


def refresh_order_analytics(
    lake: Lakehouse, run_time: datetime, marks: CommitMetadata = None
) -> None:
    """Refresh the monthly metrics from silver. Empty groups are deleted; unchanged groups keep their timestamp."""
    _refresh_totals(
        lake, S.ORDER_ANALYTICS, [*S.CALENDAR_FIELDS, "status"], run_time, marks
    )


def refresh_order_lineage(
    lake: Lakehouse, run_time: datetime, marks: CommitMetadata = None
) -> None:
    """Refresh each source file's contribution to the monthly metrics. Orders without a source file are excluded."""
    _refresh_totals(lake, S.ORDER_LINEAGE, S.ORDER_LINEAGE.key, run_time, marks)


def refresh_customer_analytics(
    lake: Lakehouse, run_time: datetime, marks: CommitMetadata = None
) -> None:
    """Refresh the customer metrics from silver without rereading orders that are already aggregated."""
    table = S.CUSTOMER_ANALYTICS
    keys = ["customer_id"]
    lake.create_branch(S.GOLD)
    orders, customers = sources = [
        pin_source(lake, source, S.SILVER)
        for source in (S.ORDERS_SILVER, S.CUSTOMERS_SILVER)
    ]
    if all(
        get_pending_changes(lake, table, S.GOLD, source).is_empty for source in sources
    ):
        return
    sums_table = _sums_table(table, keys)
    with lake.transaction(S.GOLD, f"Update {table.name}") as transaction:
        metrics_df = _update_running_sums(
            transaction,
            sums_table,
            keys,
            get_pending_changes(lake, sums_table, S.GOLD, orders),
            "total_spent",
            run_time,
        )
        customers_df = customers.read().select(
            "customer_id", F.col("name").alias("customer_name"), "processed_at"
        )
        report_df = customers_df.join(metrics_df, keys).withColumn(
            "created_at", F.greatest("created_at", "processed_at")
        )
        transaction.replace(table, _cast_to_table_schema(table, report_df))
        record_sources(transaction, table, sources, marks)


def upsert_current_customers(lake: Lakehouse, batch_df: DataFrame) -> int:
    """Upsert each customer's most recently delivered record and return the number of rows changed.

    Existing and incoming rows are deduplicated together, so the result does not depend on how
    deliveries are split into batches, on their order, or on a batch being applied twice.
    """
    table = S.CUSTOMERS_CURRENT
    delivery_date = F.col(S.DELIVERED_ON)
    first_date_col = "first_delivered_on"
    last_date_col = "last_delivered_on"
    complete_df = batch_df.filter(all_not_null(S.DATED_CUSTOMERS_BRONZE.columns))
    incoming_df = complete_df.select(
        *S.CUSTOMER_FIELDS,
        delivery_date.alias(first_date_col),
        delivery_date.alias(last_date_col),
    )
    with layer_transaction(lake, S.SILVER, f"Upsert {table.name}") as transaction:
        stored_df = transaction.rows_near(table, KeyFilter(incoming_df, table.key))
        existing_df = stored_df.select(
            *table.columns,
            F.struct(to_row_struct(table, stored_df).alias("old"), FILE).alias(
                "_stored"
            ),
        )
        aggregates = F.min(first_date_col).alias("_earliest"), F.max("_stored").alias(
            "_was"
        )
        candidates_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        latest_df = get_latest_per_key(
            candidates_df, table.key, [last_date_col, "signup_date"], *aggregates
        )
        current_df = latest_df.withColumn(first_date_col, F.col("_earliest"))
        if not transaction.version(table).parts:
            return transaction.upsert(table, current_df)
        return transaction.apply_changes(
            table,
            current_df.select("_was.*", to_row_struct(table, current_df).alias("new")),
        )


def get_changes_between(
    lake: Lakehouse,
    table: Table,
    old_commit_id: int,
    new_commit_id: int,
    values: list[str],
) -> DataFrame:
    """Return the inserts, updates and deletes between two commits."""
    change_feed_df = read_change_feed(
        lake,
        lake.version(table, new_commit_id).table,
        [new_commit_id],
        since=old_commit_id,
    )
    return changed_rows(
        get_before_after_values(change_feed_df, table.key, values), table.key, values
    )


def _get_raw_column_mapping(refinement: silver.SilverTransform) -> dict[str, str]:
    """Map each bronze column to the silver column that holds its raw value."""
    return {
        name: f"received_{name}" if name in refinement.cleaned else name
        for name in refinement.bronze.columns
    }


def _with_raw_columns(
    refinement: silver.SilverTransform, stored_bronze: Table
) -> silver.SilverTransform:
    """Return the transform with the silver tracking columns needed to reconstruct the raw rows."""
    bronze = refinement.bronze.with_tracking(
        {"file_name": S.STRING} if "file_name" in stored_bronze.tracking else {}
    )
    tracked_transform = replace(refinement, bronze=bronze)
    raw_column_types = {
        column: bronze.schema[name].dataType
        for name, column in _get_raw_column_mapping(tracked_transform).items()
    }
    return tracked_transform.stored_as(
        refinement.silver.with_tracking(raw_column_types)
    )


def _derive_silver_columns(
    refinement: silver.SilverTransform, latest_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Derive the silver columns from ``winner``, a struct column holding the latest raw row."""
    raw_copies = {
        column: F.col(name)
        for name, column in _get_raw_column_mapping(refinement).items()
        if column != name
    }
    return refinement.clean(
        latest_df.select("*", "winner.*").withColumns(raw_copies),
        run_time,
        *latest_df.columns,
    )


def _read_candidate_rows(
    transaction: Transaction, table: Table, key_filter: KeyFilter
) -> DataFrame:
    """Read the stored rows that pass ``key_filter``. Large key sets skip file pruning, as it would exclude nothing."""
    if key_filter.keys.count() < BULK_KEYS:
        return transaction.rows_near(table, key_filter)
    return key_filter.apply(transaction.read(table, with_file=True))


def _is_bulk_load(received: DataFrame, existing_df: DataFrame) -> bool:
    row_count = received.count()
    return (
        row_count >= BULK_KEYS
        and row_count * STORED_PER_BULK_ROW >= existing_df.count()
    )


@contextmanager
def _build_duplicate_filter(
    tables: Sequence[DataFrame], key: Sequence[str]
) -> Iterator[DuplicateKeyFilter]:
    """Yield a filter for keys duplicated across ``tables``, materialized once for all subsequent writes."""
    duplicate_filter = DuplicateKeyFilter.across(tables, key)
    with materialized(duplicate_filter.bitmap) as bitmap:
        yield replace(duplicate_filter, bitmap=bitmap)


@contextmanager
def _get_latest_versions(
    refinement: silver.SilverTransform, received: DataFrame
) -> Iterator[DataFrame]:
    """Yield the latest version of each key, materialized for reuse. Bulk loads read unique keys from the source."""
    if received.count() < BULK_KEYS:
        with materialized(refinement.newest(received)) as latest_df:
            yield latest_df
        return
    complete_df = refinement.complete(received)
    with _build_duplicate_filter(
        [complete_df], refinement.silver.key
    ) as duplicate_filter:
        with materialized(
            refinement.newest(duplicate_filter.repeated(complete_df))
        ) as deduplicated_df:
            yield deduplicated_df.unionByName(duplicate_filter.lone(complete_df))


def _run_initial_load(
    transaction: Transaction,
    refinement: silver.SilverTransform,
    received: DataFrame,
    run_time: datetime,
) -> None:
    """Write the silver table and its dropped-keys side table for the first time."""
    with _get_latest_versions(refinement, received) as latest_df:
        cleaned_df = _derive_silver_columns(
            refinement, latest_df.select(F.struct("*").alias("winner")), run_time
        )
        valid_df = cleaned_df.filter(refinement.belongs())
        dropped_df = cleaned_df.filter(~refinement.belongs())
        run_concurrently(
            received.sparkSession,
            lambda: transaction.append(refinement.silver, valid_df.drop("winner")),
            lambda: transaction.append(
                dropped_table(refinement),
                dropped_df.select("winner.*").hint("rebalance"),
            ),
            lambda: quarantine_new_rejects(transaction, refinement, cleaned_df),
        )


def _upsert_latest_versions(
    transaction: Transaction,
    refinement: silver.SilverTransform,
    received: DataFrame,
    kept: DataFrame,
    dropped_df: DataFrame,
    include_existing: bool,
    run_time: datetime,
    lone: DataFrame | None = None,
) -> None:
    """Find the latest version of each key across the three DataFrames in one shuffle, and write the changes.

    ``kept`` and ``dropped_df`` are existing rows with their files. Unless ``include_existing`` is set, ``received``
    must hold all versions of their keys, and keys missing from it are deleted. Unchanged rows keep ``processed_at``.
    ``lone`` holds additional bulk rows that skip deduplication because each is the only version of a new key.
    """
    table = transaction.version(refinement.silver).table
    columns = refinement.bronze.columns
    side_table = transaction.version(dropped_table(refinement)).table

    def build_existing_struct(
        name: str, target_table: Table, rows: DataFrame
    ) -> Column:
        return F.struct(to_row_struct(target_table, rows).alias("old"), FILE).alias(
            name
        )

    raw_columns = (
        F.col(column).alias(name)
        for name, column in _get_raw_column_mapping(refinement).items()
    )
    candidates = (
        received.select(*columns),
        kept.select(*raw_columns, build_existing_struct("kept", table, kept)),
        dropped_df.select(
            *columns, build_existing_struct("dropped", side_table, dropped_df)
        ),
    )
    candidates = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        candidates,
    )
    is_existing = F.expr("kept IS NOT NULL OR dropped IS NOT NULL")
    version = latest_row_struct([refinement.newest_by], columns)
    versions_df = candidates.groupBy(*table.key).agg(
        F.min(F.when(F.lit(include_existing) | ~is_existing, version)).alias("newest"),
        F.max(
            F.when(is_existing, F.struct(version.alias("version"), "kept", "dropped"))
        ).alias("stored"),
    )
    # Skip unchanged keys only with include_existing; otherwise a stored row may not match its raw version.
    pending_df = (
        versions_df.filter("NOT newest <=> stored.version")
        if include_existing
        else versions_df
    )
    latest_row = F.expr(
        f"IF(newest IS NULL, NULL, struct({', '.join(f'newest.{c}' for c in columns)})) AS winner"
    )
    with materialized(
        pending_df.select(latest_row, "stored.kept", "stored.dropped")
    ) as latest_df:
        if lone is not None:
            latest_df = latest_df.unionByName(
                lone.select(F.struct(*columns).alias("winner")),
                allowMissingColumns=True,
            )
        cleaned_df = _derive_silver_columns(refinement, latest_df, run_time)
        is_valid = refinement.belongs().eqNullSafe(True)
        is_unchanged_sql = " AND ".join(
            f"kept.old.{c} <=> {c}" for c in table.required if c != "processed_at"
        )
        timestamped_df = cleaned_df.withColumn(
            "processed_at",
            F.expr(f"IF({is_unchanged_sql}, kept.old.processed_at, processed_at)"),
        )
        side_rows_df = cleaned_df.filter(F.col("dropped").isNotNull() | ~is_valid)
        side_changes_df = side_rows_df.select(
            "dropped.*", F.when(~is_valid, F.col("winner")).alias("new")
        )

        def apply_silver_changes(rows: DataFrame) -> int:
            changes_df = rows.select(
                "kept.*", F.when(is_valid, to_row_struct(table, rows)).alias("new")
            )
            return transaction.apply_changes(table, changes_df)

        def write_silver() -> int:
            if lone is None and latest_df.filter("kept IS NULL").count() < BULK_KEYS:
                return apply_silver_changes(timestamped_df)
            inserts_df = cleaned_df.filter("kept IS NULL").filter(is_valid)
            return transaction.append_beside(
                table,
                inserts_df,
                lambda: apply_silver_changes(timestamped_df.filter("kept IS NOT NULL")),
            )

        changed_count, *_ = run_concurrently(
            received.sparkSession,
            write_silver,
            lambda: transaction.apply_changes(side_table, side_changes_df),
            lambda: quarantine_new_rejects(transaction, refinement, cleaned_df),
        )
    log.info("%s: %d rows inserted, updated or deleted", table.name, changed_count)


def _refresh_totals(
    lake: Lakehouse,
    table: Table,
    keys: Sequence[str],
    run_time: datetime,
    marks: CommitMetadata,
) -> None:
    lake.create_branch(S.GOLD)
    orders = pin_source(lake, S.ORDERS_SILVER, S.SILVER)
    if get_pending_changes(lake, table, S.GOLD, orders).is_empty:
        return
    sums_table = _sums_table(table, keys)
    with lake.transaction(S.GOLD, f"Update {table.name}") as transaction:
        metrics_df = _update_running_sums(
            transaction,
            sums_table,
            keys,
            get_pending_changes(lake, sums_table, S.GOLD, orders),
            "total_revenue",
            run_time,
        )
        transaction.replace(table, _cast_to_table_schema(table, metrics_df))
        record_sources(transaction, table, [orders], marks)


def _cast_to_table_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.select(
        *(F.col(field.name).cast(field.dataType) for field in table.schema)
    )


def _sums_table(table: Table, keys: Sequence[str]) -> Table:
    columns = {
        **{name: table.schema[name].dataType for name in keys},
        **running_sums.SUM_COLUMNS,
        "created_at": S.TIMESTAMP,
    }
    return Table.declare(f"{table.name}_sums", columns, key=[*keys, "band"])


def _update_running_sums(
    transaction: Transaction,
    sums_table: Table,
    keys: Sequence[str],
    orders: PendingChanges,
    total: str,
    run_time: datetime,
) -> DataFrame:
    """Apply pending order changes to the running sums and return the metrics for every group."""
    if not orders.is_empty:
        removed_df, added_df = (df.filter(all_not_null(keys)) for df in orders.rows())
        delta_df = running_sums.net_change(removed_df, added_df, keys, "total_amount")
        combined_df = transaction.read(sums_table).unionByName(
            delta_df.withColumn("created_at", timestamp_ntz_literal(run_time))
        )
        transaction.replace(
            sums_table,
            running_sums.merge_sums(
                combined_df, keys, F.max("created_at").alias("created_at")
            ),
        )
        record_sources(transaction, sums_table, [orders.source])
    return (
        transaction.read(sums_table)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("total_orders"),
            running_sums.total().alias(total),
            (running_sums.total() / F.sum("row_count")).alias("avg_order_value"),
            F.max("created_at").alias("created_at"),
        )
    )
