"""Read-only commands for querying, profiling and validating tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake import schemas as S
from tierlake.cli.commands import (
    OUTPUT,
    PERIOD,
    CommandGroup,
    Context,
    argument,
    as_ref,
    as_utc,
)
from tierlake.frames import create_local_df
from tierlake.operators import ordering
from tierlake.operators import profile as profiles
from tierlake.plans import audits
from tierlake.quality.checks import castable_to, quality_report
from tierlake.quality.suites import bronze_order_checks
from tierlake.queries.index import all_queries
from tierlake.warehouse import MAIN
from tierlake.warehouse.inventory import table_stats

COMMANDS = CommandGroup()

_SCAN = (
    argument("table"),
    argument("--ref", type=as_ref, default=MAIN, help="branch, tag or commit id"),
    argument("--as-of", type=as_utc, help="read the ref as it stood at this time"),
    argument("--where", help="SQL filter"),
    PERIOD,
    argument("--columns", nargs="+"),
    OUTPUT,
)


def _scan(context: Context, args: Namespace) -> DataFrame:
    ref = context.lake.commit_at(args.ref, args.as_of) if args.as_of else args.ref
    return context.lake.read(args.table, ref, args.where, args.columns, args.period)


def _show_check_results(context: Context, report_df: DataFrame) -> bool:
    """Show a small report and return whether all checks passed. Collects it to avoid recomputation."""
    results = report_df.collect()
    context.show(create_local_df(context.spark, results, report_df.schema))
    return all(result.passed for result in results)


@COMMANDS(
    *_SCAN,
    argument("--limit", type=int, default=10),
    argument("--offset", type=int, default=0),
)
def preview(context: Context, args: Namespace) -> None:
    """Show a table's size and first rows, or a page of rows starting at an offset."""
    df = _scan(context, args)
    key_columns = [
        name
        for name in context.lake.version(args.table, args.ref).table.key
        if name in df.columns
    ]
    order_by = key_columns or df.columns
    if args.offset:
        context.show(
            ordering.page(df, order_by, args.offset, args.limit).orderBy("position")
        )
    else:
        context.show(ordering.preview(df, order_by, args.limit))


@COMMANDS(*_SCAN)
def scan(context: Context, args: Namespace) -> None:
    """Read a table, optionally filtering rows and selecting columns."""
    context.show(_scan(context, args))


@COMMANDS(*_SCAN)
def describe(context: Context, args: Namespace) -> None:
    """Show summary statistics for each column: counts, distinct count, min, max and exact quartiles."""
    df = _scan(context, args)
    distinct_counts_df = profiles.column_counts(df).select(
        "column_name", "distinct_count"
    )
    context.show(distinct_counts_df.join(profiles.describe(df), "column_name"))


@COMMANDS(
    *_SCAN, argument("--by", required=True, help="column whose values are counted")
)
def value_counts(context: Context, args: Namespace) -> None:
    """Count the occurrences of each value in a column, most frequent first."""
    context.show(
        profiles.value_counts(_scan(context, args), args.by).orderBy(
            "row_count", ascending=False
        )
    )


@COMMANDS(*_SCAN, argument("condition", help="SQL condition"))
def holds(context: Context, args: Namespace) -> bool:
    """Check a SQL condition against every row of a table. Fails if it is false for any row."""
    passed_col = profiles.all_rows_satisfy(F.expr(args.condition)).alias("passed")
    return _show_check_results(context, _scan(context, args).agg(passed_col))


@COMMANDS(
    *_SCAN, argument("column"), argument("type", help="a Spark SQL type, such as int")
)
def fits(context: Context, args: Namespace) -> bool:
    """Count the values in a column that cannot be cast to a type. Fails if there are any."""
    checks = [castable_to(args.column, args.type)]
    return _show_check_results(
        context, quality_report(_scan(context, args), checks, args.table)
    )


@COMMANDS(OUTPUT)
def stats(context: Context, args: Namespace) -> bool:
    """Show row counts for the six medallion tables. Fails if any table is unreadable."""
    report_df = table_stats(context.lake, audits.list_layer_tables())
    context.show(report_df)
    return report_df.filter("NOT readable").isEmpty()


@COMMANDS(OUTPUT)
def smoke_test(context: Context, args: Namespace) -> bool:
    """Verify that all layers exist and the silver orders pass sanity checks."""
    return _show_check_results(context, audits.smoke_test(context.lake))


@COMMANDS(argument("--ref", type=as_ref, default=S.BRONZE), OUTPUT)
def check(context: Context, args: Namespace) -> bool:
    """Run the standard data quality checks on the bronze orders."""
    orders_df = context.lake.read(S.ORDERS_BRONZE, args.ref)
    return _show_check_results(
        context, quality_report(orders_df, bronze_order_checks(), S.ORDERS_BRONZE.name)
    )


@COMMANDS(
    argument("name", choices=all_queries(), metavar="name"),
    argument("landing", help="landing folder"),
    OUTPUT,
)
def query(context: Context, args: Namespace) -> None:
    """Run a built-in query against a landing folder."""
    context.show(all_queries()[args.name](context.spark, args.landing))


@COMMANDS()
def queries(context: Context, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
