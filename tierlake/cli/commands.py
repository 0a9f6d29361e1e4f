"""Shared context, registration and argument helpers for CLI commands."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierlake.errors import TierlakeError
from tierlake.session import build_session
from tierlake.warehouse import Lakehouse
from tierlake.warehouse.parts import Period

Argument = tuple[tuple, dict]

_MAX_DISPLAY_ROWS = 100


class Context:
    """A command's Spark session and warehouse, both initialized lazily."""

    def __init__(self, args: argparse.Namespace, run_time: datetime):
        self._args = args
        self.run_time = run_time

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(master=self._args.master)

    @cached_property
    def lake(self) -> Lakehouse:
        if not self._args.warehouse:
            raise TierlakeError("this command needs --warehouse")
        return Lakehouse(
            self.spark, self._args.warehouse, self._args.namespace, self._args.author
        )

    def show(self, df: DataFrame) -> None:
        """Write the full result as Parquet if ``--output`` is set; otherwise print its first rows."""
        if output_path := getattr(self._args, "output", None):
            df.write.parquet(output_path)
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=80)


# A handler returns False if it ran to completion but should exit non-zero, e.g. after a failed check.
Handler = Callable[[Context, argparse.Namespace], bool | None]


class CommandGroup:
    """A registry of subcommands. Each handler's name and docstring become its command name and help text."""

    def __init__(self):
        self._commands: list[tuple[Handler, tuple[Argument, ...]]] = []

    def __call__(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._commands.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, arguments in self._commands:
            name = handler.__name__.strip("_").replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for names, options in arguments:
                parser.add_argument(*names, **options)


def argument(*names: str, **options) -> Argument:
    return names, options


def flag(name: str, description: str) -> Argument:
    return argument(name, action="store_true", help=description)


def as_ref(text: str) -> str | int:
    """Parse an all-digit string as a commit ID, and anything else as a branch or tag name."""
    return int(text) if text.isdecimal() else text


def as_utc(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def as_period(text: str) -> Period:
    """Parse a column name and an ISO time range, such as ``order_date=2024-03-01/2024-03-08``."""
    column, _, time_range = text.rpartition("=")
    start, end = map(as_utc, time_range.split("/"))
    return Period(column, start, end)


PERIOD = argument(
    "--period",
    type=as_period,
    help="such as order_date=2024-03-01/2024-03-08; the end is left out",
)
OUTPUT = argument(
    "--output", help="new folder for the whole result as Parquet, in place of printing"
)
PREFER = argument(
    "--prefer",
    choices=["source", "target"],
    help="side that wins conflicts; none by default",
)
BY_CELL = flag("--by-cell", "combine edits to different columns of one row")
