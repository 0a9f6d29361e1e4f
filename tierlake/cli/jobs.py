"""Commands for ingesting and transforming data."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame

from tierlake import schemas as S
from tierlake.cli.commands import OUTPUT, CommandGroup, Context, argument, flag
from tierlake.errors import TierlakeError
from tierlake.files import Folder
from tierlake.plans import bronze as bronze_jobs
from tierlake.plans import daily as daily_jobs
from tierlake.plans import (
    deliveries,
    exports,
    incremental,
    medallion,
    retention,
    run_log,
)
from tierlake.plans import gold as gold_jobs
from tierlake.plans import silver as silver_jobs
from tierlake.quality import drift as drift_checks
from tierlake.sources import samples
from tierlake.sources.csv_files import CsvDialect
from tierlake.sources.csv_pieces import PIECE_BYTES
from tierlake.sources.database import DatabaseTable
from tierlake.sources.landing import CUSTOMER_FEED, ORDER_FEED, read_feed, read_source
from tierlake.sources.lines import read_lines
from tierlake.spec import Spec, ingestion, validation
from tierlake.spec.preparation import prepare, read_records
from tierlake.streaming import layers, monitoring
from tierlake.streaming.large_files import ingest_large_csv
from tierlake.streaming.runner import MAX_FILES_PER_TRIGGER, read_file_stream
from tierlake.warehouse import Table

COMMANDS = CommandGroup()

_BRONZE = {"orders": S.ORDERS_BRONZE, "customers": S.CUSTOMERS_BRONZE}
_SILVER = {"orders": silver_jobs.ORDERS_BY_MONTH, "customers": silver_jobs.CUSTOMERS}
_GOLD = {report.table.name: report for report in gold_jobs.REPORTS}
_GOLD_REFRESHES = {
    S.ORDER_ANALYTICS.name: incremental.refresh_order_analytics,
    S.CUSTOMER_ANALYTICS.name: incremental.refresh_customer_analytics,
}
_DAYS = argument(
    "days", nargs="+", type=date.fromisoformat, help="days of delivery, as 2024-12-01"
)
_DATED = flag("--dated", "the records end in a delivered_on column")
_PIECE_BYTES = argument(
    "--piece-bytes",
    type=int,
    default=PIECE_BYTES,
    help="how much of a file one task reads",
)
_PIECES_AT_ONCE = argument(
    "--pieces-at-once",
    type=int,
    help="pieces per commit; by default four for each core",
)
_FILE_NAME = argument(
    "--name", help="name by which the file is known, if its own is not unique"
)
_DELIMITER = argument("--delimiter", default=",")
_INCREMENTAL = flag(
    "--incremental", "take in only what the source has gained since the last run"
)


@COMMANDS(
    argument("folder", help="gets the new subfolders orders and customers"),
    argument("--orders", type=int, default=samples.DEFAULT_ORDERS),
    argument("--customers", type=int, default=samples.DEFAULT_CUSTOMERS),
    argument("--seed", type=int, default=samples.DEFAULT_SEED),
)
def sample_data(context: Context, args: Namespace) -> None:
    """Generate sample orders and customers from a random seed and export them as CSV."""
    orders_path = f"{args.folder}/orders"
    customers_path = f"{args.folder}/customers"
    exports.export_sample_orders(
        context.spark,
        orders_path,
        context.run_time,
        args.orders,
        args.customers,
        args.seed,
    )
    exports.export_sample_customers(
        context.spark, customers_path, args.customers, args.seed
    )


@COMMANDS(
    argument("landing", help="landing folder to draw from"),
    argument("folder", help="new landing folder"),
    argument("--fraction", type=float, default=0.1),
    argument("--seed", type=int, default=samples.DEFAULT_SEED),
)
def development_sample(context: Context, args: Namespace) -> None:
    """Copy a sample of customers, with all their orders, to a new landing folder."""
    feeds = {
        table: read_source(context.spark, args.landing, table)
        for table in (CUSTOMER_FEED, ORDER_FEED)
    }
    exports.export_development_sample(feeds, args.folder, args.fraction, args.seed)


@COMMANDS(
    argument("orders", help="CSV file or folder"),
    argument("customers", help="CSV file or folder"),
    _DATED,
    flag("--crlf", "lines end in a carriage return and a line feed"),
    flag(
        "--single-line",
        "no field holds a line break, which spares the search for the borders of records",
    ),
    _PIECE_BYTES,
    flag("--resume", "skip the stages that the run with this --run-time has finished"),
    flag(
        "--strict",
        "fail on a row that lacks a required field, in place of quarantining it",
    ),
    flag("--check", "stop before writing if the orders fail the bronze suite"),
)
def run(context: Context, args: Namespace) -> None:
    """Run all six pipeline stages, from CSV files to both gold tables."""
    medallion.run_from_csv(
        context.lake,
        args.orders,
        args.customers,
        context.run_time,
        dated=args.dated,
        dialect=CsvDialect(
            "\r\n" if args.crlf else "\n", not args.single_line, args.piece_bytes
        ),
        resume=args.resume,
        quarantine=not args.strict,
        check_orders=args.check,
    )


@COMMANDS(
    argument("landing", help="landing folder with the two daily feeds"),
    flag(
        "--audit",
        "check each order delivery first, and fail afterwards if one was refused or degraded",
    ),
)
def daily(context: Context, args: Namespace) -> bool:
    """Load new deliveries and refresh the silver and gold tables."""
    feeds = [
        read_feed(context.spark, args.landing, feed)
        for feed in (ORDER_FEED, CUSTOMER_FEED)
    ]
    if args.audit:
        return (
            daily_jobs.run_audited(context.lake, *feeds, context.run_time)
            .filter("refused OR degraded")
            .isEmpty()
        )
    daily_jobs.run_daily(context.lake, *feeds, context.run_time)
    return True


@COMMANDS(OUTPUT)
def trend(context: Context, args: Namespace) -> None:
    """Show which audited order deliveries were rejected or degraded, newest first."""
    audit_results_df = deliveries.get_audit_results(
        context.lake, S.ORDERS_BRONZE, daily_jobs.build_order_audit()
    )
    context.show(audit_results_df.orderBy(S.DELIVERED_ON, ascending=False))


@COMMANDS(
    argument("landing", help="landing folder with the order feed"),
    argument("--column", default="total_amount"),
    argument("--baseline-days", type=int, default=drift_checks.DriftRule.baseline_days),
    OUTPUT,
)
def drift(context: Context, args: Namespace) -> bool:
    """Check a column in each new delivery for drift against a trailing baseline. Fails if new drift is detected."""
    feed_df = read_source(context.spark, args.landing, ORDER_FEED)
    rule = drift_checks.DriftRule(args.baseline_days)
    drift_starts = drift_checks.record_drift(
        context.lake, ORDER_FEED.name, feed_df, args.column, rule
    )
    history_df = drift_checks.drift_history(context.lake, ORDER_FEED.name, args.column)
    context.show(history_df.orderBy(S.DELIVERED_ON, ascending=False))
    return not drift_starts


@COMMANDS(
    argument(
        "--months",
        type=int,
        default=retention.COHORT_MONTHS,
        help="how long to follow a cohort",
    ),
    OUTPUT,
)
def cohorts(context: Context, args: Namespace) -> None:
    """Refresh the monthly customer sets and show retention for each monthly cohort of new customers."""
    retention.refresh_retention(context.lake, context.run_time)
    cohorts_df = retention.cohorts(
        context.lake.read(retention.MONTHLY_CUSTOMERS, S.GOLD), args.months
    )
    context.show(cohorts_df.orderBy("year", "month", "months_later"))


@COMMANDS(_DAYS, OUTPUT)
def withdraw(context: Context, args: Namespace) -> None:
    """Withdraw order deliveries from all layers and list the affected orders."""
    context.show(daily_jobs.withdraw_orders(context.lake, args.days, context.run_time))


@COMMANDS(_DAYS)
def readmit(context: Context, args: Namespace) -> None:
    """Allow the next daily run to reload withdrawn order deliveries."""
    deliveries.readmit(context.lake, S.ORDERS_BRONZE, args.days)


@COMMANDS(
    argument("path", help="CSV file or folder"), argument("--encoding", default="UTF-8")
)
def trace(context: Context, args: Namespace) -> bool:
    """Load new order files through to gold, tracking each row's source file. Fails if any file is rejected."""
    lines_df = read_lines(context.spark, args.path, args.encoding)
    return not daily_jobs.run_with_lineage(
        context.lake, lines_df, context.run_time
    ).rejected


@COMMANDS(
    flag("--stages", "show each stage's start, duration and outcome instead"), OUTPUT
)
def runs(context: Context, args: Namespace) -> None:
    """Show what each run changed in each table."""
    lake = context.lake
    report_df = (
        lake.read(run_log.RUN_LOG, run_log.RUNS_BRANCH)
        if args.stages
        else run_log.run_history(lake)
    )
    context.show(report_df.orderBy("run_no", "table_name"))


@COMMANDS(
    argument("table"),
    argument("--branch", default=S.SILVER),
    argument(
        "--key",
        nargs="+",
        default=(),
        help="columns that identify a row; by default the table's key",
    ),
    OUTPUT,
)
def blame(context: Context, args: Namespace) -> None:
    """Show the run and commit that last changed each row of a table."""
    context.show(run_log.blame_runs(context.lake, args.table, args.branch, args.key))


@COMMANDS(
    argument("entity", choices=_BRONZE),
    argument("path", help="CSV file or folder"),
    flag("--quarantine", "set bad lines aside, in place of refusing their whole file"),
    argument("--encoding", default="UTF-8"),
)
def bronze(context: Context, args: Namespace) -> bool:
    """Append CSV files to a bronze table. Fails if any file is rejected."""
    lines_df = read_lines(context.spark, args.path, args.encoding)
    if args.quarantine:
        bronze_jobs.ingest_csv_lines(context.lake, _BRONZE[args.entity], lines_df)
        return True
    return not bronze_jobs.ingest_csv_files(
        context.lake, _BRONZE[args.entity], lines_df
    ).rejected


@COMMANDS(
    argument("entity", choices=_BRONZE),
    argument("path", help="one CSV file of any size, whose records may span lines"),
    _DATED,
    _PIECE_BYTES,
    _PIECES_AT_ONCE,
    _FILE_NAME,
    _DELIMITER,
    flag(
        "--growing",
        "the file is still being appended to, so its unfinished last record waits",
    ),
)
def bronze_large(context: Context, args: Namespace) -> None:
    """Append a large CSV file to bronze in parallel splits, resuming where the previous run stopped."""
    table = _BRONZE[args.entity].with_tracking(
        {S.DELIVERED_ON: S.DATE} if args.dated else {}
    )
    ingest_large_csv(
        context.lake, table, args.path, growing=args.growing, **_get_read_options(args)
    )


@COMMANDS(
    argument("path", help="one CSV file of orders, which is only ever appended to"),
    _DATED,
    _PIECE_BYTES,
    _PIECES_AT_ONCE,
    _FILE_NAME,
    _DELIMITER,
    flag(
        "--finished",
        "the writer is done, so the last record counts even without a line feed",
    ),
)
def follow(context: Context, args: Namespace) -> None:
    """Tail an append-only file, loading orders added since the last run through to gold."""
    daily_jobs.tail_order_export(
        context.lake,
        args.path,
        context.run_time,
        args.dated,
        args.finished,
        **_get_read_options(args),
    )


def _get_read_options(args: Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in ("piece_bytes", "pieces_at_once", "name", "delimiter")
    }


@COMMANDS(argument("path", help="file or folder with one JSON object per line"))
def bronze_json(context: Context, args: Namespace) -> None:
    """Append customers from JSON responses to bronze and quarantine invalid records."""
    bronze_jobs.ingest_json_lines(
        context.lake, S.CUSTOMER_RESPONSES_BRONZE, read_lines(context.spark, args.path)
    )


@COMMANDS(
    argument("url", help="JDBC URL"),
    argument("table"),
    argument(
        "--split-by", default="user_id", help="integer column by which the table is cut"
    ),
    argument("--pieces", type=int, default=DatabaseTable.pieces),
)
def bronze_database(context: Context, args: Namespace) -> None:
    """Append users from a JDBC table to bronze."""
    source = DatabaseTable(args.url, args.table, args.split_by, args.pieces)
    bronze_jobs.ingest_database(context.lake, S.USERS_BRONZE, source)


@COMMANDS(argument("entity", choices=_SILVER), _INCREMENTAL)
def silver(context: Context, args: Namespace) -> None:
    """Build a silver table from its bronze table."""
    job = incremental.refresh_silver if args.incremental else silver_jobs.build
    job(context.lake, _SILVER[args.entity], context.run_time)


@COMMANDS(
    argument("year", type=int),
    argument("month", type=int, choices=range(1, 13), metavar="month"),
)
def backfill(context: Context, args: Namespace) -> None:
    """Rebuild one month of the silver orders from bronze."""
    bronze_orders_df = context.lake.read(S.ORDERS_BRONZE, S.BRONZE)
    silver_jobs.backfill_month(
        context.lake, bronze_orders_df, args.year, args.month, context.run_time
    )


@COMMANDS(
    argument("table", choices=[*_GOLD, S.CUSTOMER_RETENTION.name]),
    _INCREMENTAL,
    argument(
        "--buckets",
        type=int,
        help="read bucketed copies of the silver tables, and make them if need be",
    ),
)
def gold(context: Context, args: Namespace) -> None:
    """Build a gold table from the silver tables."""
    if args.table == S.CUSTOMER_RETENTION.name:
        retention.refresh_retention(context.lake, context.run_time)
    elif args.incremental and args.table in _GOLD_REFRESHES:
        _GOLD_REFRESHES[args.table](context.lake, context.run_time)
    else:
        gold_jobs.build(
            context.lake, _GOLD[args.table], context.run_time, buckets=args.buckets
        )


@COMMANDS(
    argument(
        "spec",
        help="JSON file; a relative source location in it is taken from the file's folder",
    ),
    flag("--trial", "only test a sample of each upload, and write nothing"),
)
def ingest(context: Context, args: Namespace) -> bool:
    """Ingest a source according to its spec. Fails if any upload is withheld."""
    spec_dir, _, file_name = args.spec.rpartition("/")
    base_folder = Folder(context.spark, spec_dir or ".")
    spec = Spec.from_json(base_folder.read_text(file_name)).in_folder(base_folder.uri)
    if args.trial:
        prepared = prepare(read_records(context.spark, spec), spec, context.run_time)
        report_df = validation.sample_pass_rates(prepared, spec)
        failure_filter = "NOT passed"
    else:
        report_df = ingestion.ingest(context.lake, spec, context.run_time)
        failure_filter = f"outcome = '{ingestion.WITHHELD}'"
    context.show(report_df)
    return report_df.filter(failure_filter).isEmpty()


@COMMANDS(
    argument(
        "job",
        choices=[
            "bronze",
            "silver",
            "order_analytics",
            "customer_analytics",
            "delivery_quality",
        ],
    ),
    argument("orders", help="folder in which files of the order feed arrive"),
    argument(
        "--customers",
        help="the same for the customer feed; customer_analytics needs it",
    ),
    argument("--format", choices=["csv", "parquet"], default="csv"),
    flag(
        "--single-line",
        "no CSV field holds a line break, so that a large file can be read by many tasks",
    ),
    argument("--files-per-piece", type=int, default=MAX_FILES_PER_TRIGGER),
    argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    ),
)
def stream(context: Context, args: Namespace) -> None:
    """Process files that have arrived since the last run in bounded micro-batches."""
    lake = context.lake

    def read_feed_stream(folder: str | None, feed: Table) -> DataFrame:
        if folder is None:
            raise TierlakeError(f"{args.job} needs --customers")
        dialect = CsvDialect(multi_line=not args.single_line)
        return read_file_stream(
            context.spark,
            folder,
            feed.schema,
            args.format,
            args.files_per_piece,
            dialect,
        )

    orders_df = read_feed_stream(args.orders, ORDER_FEED)
    match args.job:
        case "bronze":
            job = layers.bronze_job(lake, S.DATED_ORDERS_BRONZE, orders_df)
        case "silver":
            job = layers.silver_orders_job(lake, orders_df)
        case "order_analytics":
            job = layers.order_analytics_job(lake, orders_df)
        case "customer_analytics":
            job = layers.customer_analytics_job(
                lake, orders_df, read_feed_stream(args.customers, CUSTOMER_FEED)
            )
        case _:
            job = monitoring.delivery_quality_job(lake, orders_df)
    job.start(args.interval).awaitTermination()
