"""Verify and repair a table replica that shares no files or history with its primary."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.errors import ConcurrentWriteError, CatalogConstraintError
from tierlake.operators.hash_tree import (
    LEAF_ROWS,
    LEVEL_BITS,
    MismatchedRanges,
    find_mismatched_ranges,
)
from tierlake.scratch import materialize
from tierlake.warehouse.catalog import MAIN, TableVersion
from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.parts import FILE
from tierlake.warehouse.transaction import to_row_struct

log = logging.getLogger(__name__)

# Generate a row's duplicates in chunks of this size so that no single array or task holds them all.
_MAX_COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class ReplicaDiff:
    """The differences between ``replica`` and its primary at verification time.

    ``copies`` holds each distinct ``row`` in the mismatched key ranges, with its count in the
    primary (``wanted``) and in the replica (``found``).
    """

    replica: TableVersion
    suspects: MismatchedRanges
    copies: DataFrame

    @property
    def agrees(self) -> bool:
        return self.copies.filter("wanted <> found").isEmpty()

    def differences(self) -> DataFrame:
        """Return the ``missing_rows``, ``surplus_rows`` and total ``replica_rows`` counts per mismatched key.

        A modified row counts as both missing and surplus.
        """
        key_counts_df = self.copies.groupBy(
            *(F.col("row")[name].alias(name) for name in self.suspects.key)
        ).agg(
            F.expr("sum(greatest(wanted - found, 0)) AS missing_rows"),
            F.expr("sum(greatest(found - wanted, 0)) AS surplus_rows"),
            F.expr("sum(found) AS replica_rows"),
        )
        return key_counts_df.filter("missing_rows + surplus_rows > 0")


def verify_replica(
    primary_df: DataFrame,
    lake: Lakehouse,
    table: str,
    key: Sequence[str] = (),
    ref: str | int = MAIN,
    level_bits: int = LEVEL_BITS,
    leaf_rows: int = LEAF_ROWS,
) -> ReplicaDiff:
    """Compare a stored table with ``primary_df`` as multisets, by ``key`` (default: the table's key).

    Only key ranges with mismatched digests are compared row by row. Neither side is modified.
    """
    version = lake.version(table, ref)
    key = list(key or version.table.key)
    table_def = version.table
    if not key:
        raise CatalogConstraintError(
            f"{table} has no key; name the columns by which to compare it"
        )
    table_def.check(primary_df.schema)
    sides = primary_df.select(to_row_struct(table_def, primary_df).alias("row")).select(
        "row.*"
    ), lake.store.read(version)
    mismatches = find_mismatched_ranges(*sides, key, level_bits, leaf_rows)
    log.info(
        "%s: %.3f%% of the rows are compared one by one", table, 100 * mismatches.share
    )
    tagged_dfs = (
        mismatches.rows_of(df).selectExpr("struct(*) AS row", f"{i} AS side")
        for i, df in enumerate(sides)
    )
    count_exprs = F.expr("count_if(side = 0) AS wanted"), F.expr(
        "count_if(side = 1) AS found"
    )
    return ReplicaDiff(
        version,
        mismatches,
        materialize(DataFrame.union(*tagged_dfs).groupBy("row").agg(*count_exprs)),
    )


def repair_replica(lake: Lakehouse, diff: ReplicaDiff, branch: str = MAIN) -> None:
    """Insert missing rows and delete surplus rows in a single commit.

    Only files containing a surplus row are rewritten, and the primary is not read again.
    """
    table_def = diff.replica.table
    counts_df = diff.copies
    with lake.transaction(
        branch, f"Repair {table_def.name} from its primary"
    ) as transaction:
        if transaction.version(table_def.name).digest != diff.replica.digest:
            raise ConcurrentWriteError(
                f"{table_def.name} has changed since it was verified; verify it again"
            )
        # Delete every copy of a surplus row, then reinsert the expected number of copies.
        existing_df = diff.suspects.rows_of(
            transaction.read(table_def.name, with_file=True)
        )
        surplus_df = counts_df.filter("found > wanted").selectExpr("row AS old")
        deletes_df = existing_df.select(
            to_row_struct(table_def, existing_df).alias("old"), FILE
        ).join(surplus_df, "old", "left_semi")
        inserts_df = _explode_copies(
            counts_df.selectExpr(
                "row AS new", "IF(found > wanted, wanted, wanted - found) AS times"
            )
        )
        # A corrupted replica may contain duplicates even of a declared key.
        transaction.apply_changes(
            table_def.name,
            deletes_df.unionByName(inserts_df, allowMissingColumns=True),
            by_key=False,
        )


def _explode_copies(df: DataFrame) -> DataFrame:
    chunks_df = df.filter("times > 0").selectExpr(
        "*", f"explode(sequence(0, times - 1, {_MAX_COPIES_PER_CHUNK})) AS made"
    )
    chunk_size_sql = f"int(least(times - made, {_MAX_COPIES_PER_CHUNK}))"
    return chunks_df.hint("rebalance").selectExpr(
        f"explode(array_repeat(new, {chunk_size_sql})) AS new"
    )
