"""Commands for managing a warehouse's branches, tags and data files."""

from __future__ import annotations

import logging
from argparse import Namespace

from tierlake.cli.commands import (
    BY_CELL,
    OUTPUT,
    PERIOD,
    PREFER,
    CommandGroup,
    Context,
    argument,
    as_ref,
    flag,
)
from tierlake.scratch import materialized
from tierlake.warehouse import (
    MAIN,
    Lakehouse,
    clustering,
    compaction,
    inventory,
    merging,
    replicas,
)

COMMANDS = CommandGroup()

_log = logging.getLogger(__name__)
_FROM = argument(
    "--from", dest="start", type=as_ref, default=MAIN, help="branch, tag or commit id"
)


@COMMANDS(flag("--counts", "count the rows of every table on every ref"), OUTPUT)
def refs(context: Context, args: Namespace) -> None:
    """List the branches and tags."""
    context.show(
        inventory.table_stats(context.lake)
        if args.counts
        else inventory.list_refs(context.lake)
    )


@COMMANDS(argument("ref", type=as_ref, nargs="?", default=MAIN), OUTPUT)
def log(context: Context, args: Namespace) -> None:
    """List the commits of a branch, newest first."""
    context.show(inventory.commit_log(context.lake, args.ref))


@COMMANDS(argument("name"), _FROM)
def branch(context: Context, args: Namespace) -> None:
    """Create a branch if it does not exist."""
    if not context.lake.create_branch(args.name, args.start):
        _log.info("%s exists already and was left as it is", args.name)


@COMMANDS(argument("name"), _FROM)
def tag(context: Context, args: Namespace) -> bool:
    """Create an immutable tag for a version. Fails if the name already exists."""
    return context.lake.create_tag(args.name, args.start)


@COMMANDS(argument("name"))
def delete_ref(context: Context, args: Namespace) -> bool:
    """Delete a branch or tag. Its commits remain readable by ID."""
    return context.lake.catalog.delete_ref(args.name)


@COMMANDS(
    argument("source", type=as_ref), argument("--into", default=MAIN), PREFER, BY_CELL
)
def merge(context: Context, args: Namespace) -> None:
    """Merge a branch into another."""
    result = merging.merge(
        context.lake, args.source, args.into, args.prefer, by_cell=args.by_cell
    )
    _log.info(
        "%s",
        (
            f"merged, settling {result.conflicts} conflicts"
            if result.merged
            else "nothing to merge"
        ),
    )


@COMMANDS(
    argument("table"),
    argument("source", type=as_ref),
    argument("--into", default=MAIN),
    BY_CELL,
    OUTPUT,
)
def conflicts(context: Context, args: Namespace) -> bool:
    """List a table's row-level or cell-level merge conflicts. Fails if there are any."""
    with materialized(
        merging.list_conflicts(
            context.lake, args.table, args.source, args.into, args.by_cell
        )
    ) as conflicts_df:
        context.show(conflicts_df)
        return conflicts_df.isEmpty()


@COMMANDS(
    argument("table"),
    argument("old", type=as_ref),
    argument("new", type=as_ref),
    OUTPUT,
)
def diff(context: Context, args: Namespace) -> None:
    """Show how a table differs between two versions."""
    context.show(merging.diff(context.lake, args.table, args.old, args.new))


@COMMANDS(argument("to", type=as_ref), argument("--branch", default=MAIN))
def rollback(context: Context, args: Namespace) -> None:
    """Restore a branch's tables to an earlier version, in a new commit."""
    context.lake.rollback(args.branch, args.to)


@COMMANDS(
    argument("table"),
    argument("--branch", default=MAIN),
    argument("--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES),
)
def compact(context: Context, args: Namespace) -> None:
    """Compact a table's small files into larger ones."""
    if not compaction.compact(context.lake, args.table, args.branch, args.target_bytes):
        _log.info("%s is compact already", args.table)


@COMMANDS(
    argument("table"),
    argument("columns", nargs="+", help="columns by which the table is filtered"),
    argument("--branch", default=MAIN),
    argument("--rows-per-group", type=int, default=clustering.ROWS_PER_GROUP),
    argument("--rows-per-file", type=int, default=clustering.ROWS_PER_FILE),
    flag("--full", "sort all rows, and not only those written since the last time"),
)
def cluster(context: Context, args: Namespace) -> None:
    """Cluster a table by the given columns to improve data skipping for filters on any of them."""
    row_limits = args.rows_per_group, args.rows_per_file
    if not clustering.cluster(
        context.lake, args.table, args.columns, args.branch, *row_limits, args.full
    ):
        _log.info("%s is clustered so already", args.table)


@COMMANDS(
    argument("table"),
    argument("filters", nargs="*", help="SQL conditions"),
    PERIOD,
    argument("--ref", type=as_ref, default=MAIN),
    OUTPUT,
)
def lookup_costs(context: Context, args: Namespace) -> None:
    """Show the fraction of a table that each filter has to scan."""
    filters = {condition: condition for condition in args.filters} | (
        {"period": args.period} if args.period else {}
    )
    context.show(clustering.lookup_costs(context.lake, args.table, filters, args.ref))


@COMMANDS(
    argument("table"),
    argument("primary", help="folder of the warehouse that has the original"),
    argument("--branch", default=MAIN, help="branch of the table in both warehouses"),
    argument(
        "--key",
        nargs="+",
        default=(),
        help="columns by which to compare; by default the table's key",
    ),
    flag("--repair", "make the copy equal to the original"),
    OUTPUT,
)
def verify_replica(context: Context, args: Namespace) -> bool:
    """List the keys where this warehouse's replica of a table differs from the primary. Fails if mismatches remain."""
    primary_df = Lakehouse(context.spark, args.primary, args.namespace).read(
        args.table, args.branch
    )
    comparison = replicas.verify_replica(
        primary_df, context.lake, args.table, args.key, args.branch
    )
    context.show(comparison.differences())
    if args.repair and not comparison.agrees:
        replicas.repair_replica(context.lake, comparison, args.branch)
        comparison = replicas.verify_replica(
            primary_df, context.lake, args.table, args.key, args.branch
        )
    return comparison.agrees
