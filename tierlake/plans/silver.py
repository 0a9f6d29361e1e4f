"""Silver layer: deduplicated and cleaned orders and customers.

Deduplication runs before validation. If the latest version of an order is written off, the order
is excluded rather than falling back to an older version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.functions.columns import all_not_null
from tierlake.functions.dates import calendar_parts, timestamp_ntz_literal
from tierlake.functions.numbers import is_positive
from tierlake.functions.text import email_domain, normalize_label
from tierlake.operators.dedup import get_latest_per_key
from tierlake.operators.narrowing import KeyFilter
from tierlake.plans.bronze import layer_transaction
from tierlake.plans.lineage import record_sources, pin_source
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.loading import load
from tierlake.warehouse.transaction import LoadCounts, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverTransform:
    """Transformation from a bronze table to its silver table.

    ``derive`` adds the silver columns to the deduplicated rows. Rows for which ``keep`` is false
    are intentionally dropped. Set ``quarantine`` if ``derive`` can leave a required column
    null; such rows go to a rejects table. ``cleaned`` lists the columns whose values ``derive`` modifies.
    """

    bronze: Table
    silver: Table
    newest_by: str
    derive: Callable[[DataFrame], DataFrame]
    keep: Callable[[], Column]
    cleaned: tuple[str, ...]
    quarantine: bool = False

    def complete(self, raw_df: DataFrame) -> DataFrame:
        """Select the bronze columns and drop rows with a null in any required column."""
        return raw_df.select(*self.bronze.columns).filter(
            all_not_null(self.bronze.required)
        )

    def newest(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest complete record per key, breaking ties by the smallest values."""
        return get_latest_per_key(
            self.complete(raw_df), self.silver.key, [self.newest_by]
        )

    def clean(
        self, latest_df: DataFrame, run_time: datetime, *extra_columns: str
    ) -> DataFrame:
        """Derive and select the silver columns plus ``extra_columns``, without filtering any rows."""
        derived_df = self.derive(latest_df).withColumn(
            "processed_at", timestamp_ntz_literal(run_time)
        )
        return derived_df.select(*self.silver.columns, *extra_columns)

    def belongs(self) -> Column:
        """Return the predicate a cleaned row must satisfy to be included in the silver table."""
        return (
            self.keep() & all_not_null(self.silver.required)
            if self.quarantine
            else self.keep()
        )

    def rows(self, raw_df: DataFrame, run_time: datetime) -> DataFrame:
        """Deduplicate, clean and filter ``raw_df`` to produce the silver rows."""
        return self.clean(self.newest(raw_df), run_time).filter(self.belongs())

    def stored_as(self, silver: Table) -> SilverTransform:
        return replace(self, silver=silver)


def _derive_order_columns(orders: DataFrame) -> DataFrame:
    is_completed = (F.col("status") == "completed").cast("int")
    return orders.withColumn("status", normalize_label(F.col("status"))).withColumns(
        {**calendar_parts(F.col("order_date")), "is_completed": is_completed}
    )


def _derive_customer_columns(customers: DataFrame) -> DataFrame:
    # Both expressions read the original email column, so the domain is not lowercased.
    return customers.withColumns(
        {"email": F.lower("email"), "email_domain": email_domain(F.col("email"))}
    )


ORDERS = SilverTransform(
    S.ORDERS_BRONZE,
    S.ORDERS_SILVER,
    "created_at",
    _derive_order_columns,
    lambda: is_positive(F.col("total_amount")),
    cleaned=("status",),
)
ORDERS_BY_MONTH = ORDERS.stored_as(S.ORDERS_SILVER_BY_MONTH)
CUSTOMERS = SilverTransform(
    S.CUSTOMERS_BRONZE,
    S.CUSTOMERS_SILVER,
    "signup_date",
    _derive_customer_columns,
    lambda: F.col("email").isNotNull(),
    cleaned=("email",),
    quarantine=True,
)


class CleaningCounts(NamedTuple):
    before: int
    after: int
    rejected: int


def build(
    lake: Lakehouse,
    refinement: SilverTransform,
    run_time: datetime,
    marks: dict[str, str] | None = None,
) -> CleaningCounts:
    """Fully refresh a silver table from its stored bronze table. Reruns do not create duplicates."""
    source = pin_source(lake, refinement.bronze, S.BRONZE)
    raw_df = source.read()
    with layer_transaction(
        lake, S.SILVER, f"Build {refinement.silver.name}"
    ) as transaction:
        load_counts = _overwrite_silver(transaction, refinement, raw_df, run_time)
        record_sources(transaction, refinement.silver, [source], marks)
    counts = CleaningCounts(raw_df.count(), *load_counts)
    log.info(
        "%s: %d rows before cleaning, %d after, %d rejected",
        refinement.silver.name,
        *counts,
    )
    return counts


def store(
    lake: Lakehouse, refinement: SilverTransform, raw_df: DataFrame, run_time: datetime
) -> LoadCounts:
    """Build the silver table directly from ``raw_df``, without writing a bronze table."""
    with layer_transaction(
        lake, S.SILVER, f"Build {refinement.silver.name}"
    ) as transaction:
        return _overwrite_silver(transaction, refinement, raw_df, run_time)


def backfill_month(
    lake: Lakehouse, raw_df: DataFrame, year: int, month: int, run_time: datetime
) -> int:
    """Overwrite one monthly partition of the silver orders in a single commit and return its row count.

    Other partitions are not modified, so if an order's date has moved into or out of this month,
    the other month's partition stays stale.
    """
    with layer_transaction(
        lake, S.SILVER, f"Backfill orders of {year}-{month:02d}"
    ) as transaction:
        order_date = F.col("order_date")
        month_df = raw_df.filter(
            (F.year(order_date) == year) & (F.month(order_date) == month)
        )
        # All versions of these orders are needed to determine whether the latest falls in this month.
        candidates_df = KeyFilter(month_df, ORDERS.silver.key).apply(raw_df)
        silver_df = ORDERS.rows(candidates_df, run_time)
        return transaction.replace_partition(
            S.ORDERS_SILVER_BY_MONTH, silver_df, {"year": year, "month": month}
        )


def _overwrite_silver(
    transaction: Transaction,
    refinement: SilverTransform,
    raw_df: DataFrame,
    run_time: datetime,
) -> LoadCounts:
    cleaned_df = refinement.clean(refinement.newest(raw_df), run_time).filter(
        refinement.keep()
    )
    return load(
        transaction,
        refinement.silver,
        cleaned_df,
        quarantine=refinement.quarantine,
        replace=True,
    )
