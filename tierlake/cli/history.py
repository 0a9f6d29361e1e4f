"""Commands for the row-level history of orders and customers, once it is registered in a warehouse."""

from __future__ import annotations

from argparse import Namespace

from tierlake.cli.commands import (
    BY_CELL,
    OUTPUT,
    PREFER,
    CommandGroup,
    Context,
    argument,
    as_ref,
    as_utc,
)
from tierlake.history import (
    CUSTOMERS,
    ORDERS,
    StoredHistory,
    audit,
    expiry,
    merging,
    releases,
    review,
)
from tierlake.warehouse import MAIN

COMMANDS = CommandGroup()

_TABLES = {table.name: table for table in (ORDERS, CUSTOMERS)}
_TABLE = argument("table", choices=_TABLES)
_VERSION = argument("--ref", type=as_ref, default=MAIN, help="branch, tag or commit id")


@COMMANDS(
    argument("landing", help="landing folder with the commits, refs and version logs")
)
def history_adopt(context: Context, args: Namespace) -> None:
    """Register a landing folder's history in the warehouse so new commits can extend it. No data is copied."""
    StoredHistory.adopt(context.lake, args.landing, _TABLES.values())


@COMMANDS(_TABLE, _VERSION, argument("--as-of", type=as_utc), OUTPUT)
def history_read(context: Context, args: Namespace) -> None:
    """Read a table as of a version or timestamp."""
    history = StoredHistory(context.lake)
    table = _TABLES[args.table]
    context.show(
        history.read_at(table, args.ref, args.as_of)
        if args.as_of
        else history.read(table, args.ref)
    )


@COMMANDS(_TABLE, argument("old", type=as_ref), argument("new", type=as_ref), OUTPUT)
def history_diff(context: Context, args: Namespace) -> None:
    """List the rows inserted, updated and deleted between two versions."""
    context.show(
        StoredHistory(context.lake).diff(_TABLES[args.table], args.old, args.new)
    )


@COMMANDS(_TABLE, _VERSION, OUTPUT)
def history_blame(context: Context, args: Namespace) -> None:
    """Show the commit that last changed each row."""
    context.show(
        audit.blame(StoredHistory(context.lake), _TABLES[args.table], args.ref)
    )


@COMMANDS(
    argument("source", type=as_ref),
    argument("--into", default=MAIN),
    PREFER,
    BY_CELL,
    OUTPUT,
)
def history_merge(context: Context, args: Namespace) -> None:
    """Merge a branch's changes to both tables and list any conflicts."""
    history = StoredHistory(context.lake)
    tables = list(_TABLES.values())
    plan = merging.plan_merge(
        history,
        args.source,
        args.into,
        tables,
        args.prefer,
        args.by_cell,
        virtual_base=True,
    )
    context.show(plan.conflict_report())
    merging.apply_merge(history, plan, context.run_time)


@COMMANDS(argument("to", type=as_ref), argument("--branch", default=MAIN), OUTPUT)
def history_rollback(context: Context, args: Namespace) -> None:
    """Restore both tables to an earlier version and list the reverted changes."""
    history = StoredHistory(context.lake)
    context.show(
        merging.rollback(
            history, args.branch, args.to, list(_TABLES.values()), context.run_time
        )[1]
    )


@COMMANDS(argument("--into", default=MAIN), OUTPUT)
def history_review(context: Context, args: Namespace) -> None:
    """Preview the changes and conflict counts for a cell-level merge of each open branch."""
    context.show(
        review.preview_merges(
            StoredHistory(context.lake), list(_TABLES.values()), args.into
        )
    )


@COMMANDS(
    argument(
        "cutoff",
        type=as_utc,
        help="commits from this time on stay readable, as do all refs",
    ),
    OUTPUT,
)
def history_expire(context: Context, args: Namespace) -> None:
    """Archive rows that are referenced only by expired versions."""
    tables = list(_TABLES.values())
    context.show(
        expiry.build_expiry_report(
            expiry.expire_log_entries(StoredHistory(context.lake), tables, args.cutoff),
            tables,
        )
    )


@COMMANDS(BY_CELL, OUTPUT)
def history_merge_open(context: Context, args: Namespace) -> bool:
    """Merge every open feature branch that passes review. Fails if any is blocked by a conflict or failed audit."""
    history = StoredHistory(context.lake)
    quality_checks = releases.default_quality_checks()
    _, report_df = releases.merge_open_branches(
        history, quality_checks, context.run_time, by_cell=args.by_cell
    )
    context.show(report_df)
    return report_df.filter(
        report_df.outcome.isin(releases.CONFLICT, releases.FAILED_AUDIT)
    ).isEmpty()


@COMMANDS(
    argument("tag"),
    argument("--tolerance", type=float, default=releases.TOLERANCE),
    OUTPUT,
)
def history_promote(context: Context, args: Namespace) -> bool:
    """Promote dev through staging to main and tag the release. Fails if an audit does not pass."""
    history = StoredHistory(context.lake)
    quality_checks = releases.default_quality_checks()
    _, report_df = releases.promote(
        history, quality_checks, args.tag, context.run_time, tolerance=args.tolerance
    )
    context.show(report_df)
    return report_df.filter("release_tag IS NULL").isEmpty()
