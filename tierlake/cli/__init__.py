"""Command-line interface. Each job is a subcommand that exits non-zero on an error or a failed check."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tierlake.cli import branches, history, inspection, jobs
from tierlake.cli.commands import Context, as_utc
from tierlake.errors import TierlakeError
from tierlake.functions.dates import utc_now
from tierlake.warehouse.lakehouse import DEFAULT_NAMESPACE

log = logging.getLogger("tierlake")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierlake", description="Bronze, silver and gold tables on branches."
    )
    parser.add_argument(
        "--warehouse",
        help="folder of the warehouse, on storage that all executors reach",
    )
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument("--author", help="name to record with commits")
    parser.add_argument(
        "--run-time",
        type=as_utc,
        help="time that stamps and identifies the run; now by default",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (jobs, inspection, branches, history):
        module.COMMANDS.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    run_time = args.run_time or utc_now()
    try:
        succeeded = args.run(Context(args, run_time), args)
    except TierlakeError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 1 if succeeded is False else 0
