"""End-to-end medallion pipeline: six stages from raw orders and customers to both gold tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake import schemas as S
from tierlake.errors import TierlakeError
from tierlake.functions.dates import utc_now
from tierlake.plans import bronze, gold, silver
from tierlake.plans.run_log import (
    DONE,
    FAILED,
    NOT_RUN,
    SKIPPED,
    StageResult,
    record_run,
)
from tierlake.quality.checks import enforce_checks
from tierlake.quality.suites import bronze_order_checks
from tierlake.sources import csv_pieces
from tierlake.sources.csv_files import DEFAULT_DIALECT, CsvDialect, read_csv
from tierlake.warehouse import Lakehouse

log = logging.getLogger(__name__)

_RUN_METADATA_KEY = "run"


@dataclass(frozen=True)
class Stage:
    """A pipeline step that writes one table. ``run`` must commit the metadata it receives together with its data."""

    branch: str
    table_name: str
    run: Callable[[dict[str, str]], object]


class StageFailedError(TierlakeError):
    """Raised when a stage fails. Earlier stages stay committed; ``results`` covers all stages."""

    def __init__(self, message: str, results: list[StageResult]):
        super().__init__(message)
        self.results = results


def stages(
    lake: Lakehouse,
    orders: Callable[[], DataFrame],
    customers: Callable[[], DataFrame],
    run_time: datetime,
    quarantine: bool = True,
    check_orders: bool = False,
) -> list[Stage]:
    """Return the six stages in execution order. Each source is read only when its stage runs.

    With ``check_orders``, orders that fail the bronze quality checks abort the job before anything is written.
    """

    def load_orders(marks: dict[str, str]) -> None:
        orders_df = orders()
        if check_orders:
            enforce_checks(orders_df, bronze_order_checks(), "the received orders")
        bronze.ingest_rows(lake, S.ORDERS_BRONZE, orders_df, quarantine, marks)

    def load_customers(marks: dict[str, str]) -> None:
        bronze.ingest_rows(lake, S.CUSTOMERS_BRONZE, customers(), quarantine, marks)

    return [
        Stage(S.BRONZE, S.ORDERS_BRONZE.name, load_orders),
        Stage(S.BRONZE, S.CUSTOMERS_BRONZE.name, load_customers),
        *(
            Stage(
                S.SILVER,
                transform.silver.name,
                partial(silver.build, lake, transform, run_time),
            )
            for transform in (silver.ORDERS_BY_MONTH, silver.CUSTOMERS)
        ),
        *(
            Stage(
                S.GOLD, report.table.name, partial(gold.build, lake, report, run_time)
            )
            for report in (gold.ORDER_ANALYTICS, gold.CUSTOMER_ANALYTICS)
        ),
    ]


def run_stages(
    lake: Lakehouse,
    pipeline_stages: Sequence[Stage],
    run_time: datetime,
    resume: bool = False,
) -> list[StageResult]:
    """Run ``pipeline_stages`` in order, stopping with ``StageFailedError`` at the first failure.

    A run is identified by its ``run_time``, which each stage commits with its table. With ``resume``,
    the stages that this run has already committed are skipped, so no row is loaded twice.
    Each stage's start time, duration and outcome are recorded in the run log.
    """
    run_id = run_time.isoformat()
    for layer in S.LAYER_TABLES:
        lake.create_branch(layer)
    results, failure = [], None
    for stage in pipeline_stages:
        commit_before = lake.catalog.resolve(stage.branch).commit_id
        started_at = None
        timer_start = time.monotonic()
        if failure:
            outcome = NOT_RUN
        elif resume and _has_committed(lake, stage, run_id):
            outcome = SKIPPED
        else:
            outcome, started_at = DONE, utc_now()
            try:
                stage.run({_RUN_METADATA_KEY: run_id})
            except Exception as error:
                outcome, failure = FAILED, (stage, error)
        seconds = time.monotonic() - timer_start
        commit_after = lake.catalog.resolve(stage.branch).commit_id
        results.append(
            StageResult(
                stage.table_name,
                outcome,
                seconds,
                started_at,
                stage.branch,
                commit_before,
                commit_after,
            )
        )
        log.info("stage %s: %s after %.1f s", stage.table_name, outcome, seconds)
    record_run(lake, run_time, results)
    if failure:
        stage, error = failure
        cause = str(error).partition("\n")[0]
        raise StageFailedError(
            f"stage {stage.table_name} of run {run_id} failed: {cause}", results
        ) from error
    return results


def run_from_rows(
    lake: Lakehouse,
    orders: DataFrame,
    customers: DataFrame,
    run_time: datetime,
    resume: bool = False,
) -> list[StageResult]:
    """Run all stages on raw DataFrames. Bronze is appended to; silver and gold are overwritten."""
    return run_stages(
        lake,
        stages(lake, lambda: orders, lambda: customers, run_time),
        run_time,
        resume,
    )


def run_from_csv(
    lake: Lakehouse,
    orders_path: str,
    customers_path: str,
    run_time: datetime,
    *,
    dated: bool = False,
    dialect: CsvDialect = DEFAULT_DIALECT,
    resume: bool = False,
    quarantine: bool = True,
    check_orders: bool = False,
) -> list[StageResult]:
    """Run all stages on CSV files. Set ``dated`` if the files have a trailing ``delivered_on`` column."""
    orders_table = S.DATED_ORDERS_BRONZE if dated else S.ORDERS_BRONZE
    customers_table = S.DATED_CUSTOMERS_BRONZE if dated else S.CUSTOMERS_BRONZE
    pipeline_stages = stages(
        lake,
        partial(_read_files, lake.spark, orders_path, orders_table.schema, dialect),
        partial(
            _read_files, lake.spark, customers_path, customers_table.schema, dialect
        ),
        run_time,
        quarantine,
        check_orders,
    )
    return run_stages(lake, pipeline_stages, run_time, resume)


def _read_files(
    spark: SparkSession, path: str, schema: StructType, dialect: CsvDialect
) -> DataFrame:
    """Read CSV files. Spark cannot split multiline CSV, so its split boundaries are computed first where possible."""
    if (
        dialect.multi_line
        and dialect.piece_bytes
        and csv_pieces.is_splittable(csv_pieces.list_files(spark, path))
    ):
        return csv_pieces.require_valid_records(
            csv_pieces.read_csv_splits(spark, path, schema, dialect.piece_bytes)
        )
    return read_csv(spark, path, schema, dialect)


def _has_committed(lake: Lakehouse, stage: Stage, run_id: str) -> bool:
    versions = (
        commit.tables.get(stage.table_name) for commit in lake.catalog.log(stage.branch)
    )
    return any(
        version and version.marks.get(_RUN_METADATA_KEY) == run_id
        for version in versions
    )
