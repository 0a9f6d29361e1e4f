"""Resumable streaming ingestion of one large CSV file, a few splits per micro-batch.

Stream offsets are record boundaries. Each batch commits its end offset together with its rows, and a
new run resumes from there. It reads only the rest of the file, may split it differently, and needs no
existing checkpoint: rolling back the table also rolls back the offset.
A file that is still being written is loaded incrementally across runs in the same way.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import import_module
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tierlake import schemas as S
from tierlake.errors import ConcurrentWriteError, CatalogConstraintError
from tierlake.files import Folder
from tierlake.functions.columns import all_not_null
from tierlake.plans.bronze import layer_transaction
from tierlake.scratch import create_scratch_dir
from tierlake.sources import csv_pieces
from tierlake.sources.csv_pieces import (
    FAULT,
    PIECE_BYTES,
    RECORD_NO,
    RecordBoundary,
    CsvFile,
    FileFingerprint,
)
from tierlake.tasks import distribute_package
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.loading import (
    is_excluded,
    get_non_nullable_columns,
    rejects_table_name,
    with_missing_fields,
)
from tierlake.warehouse.transaction import LoadCounts, Transaction

log = logging.getLogger(__name__)

# A task falls back to sort-based writing once it has this many files open, so allow one more than it needs.
_OPEN_FILES = 3


def read_split_stream(
    spark: SparkSession,
    file: CsvFile,
    borders: Sequence[RecordBoundary],
    pieces_at_once: int,
) -> DataFrame:
    """Stream the raw records between the first and last boundary in ``borders``. Requires a new checkpoint."""
    distribute_package(spark)
    spark.dataSource.register(source := _create_split_data_source())
    options = {
        "file": json.dumps(file),
        "borders": json.dumps(borders),
        "pieces_at_once": pieces_at_once,
    }
    schema = from_arrow_schema(csv_pieces.raw_schema(file.width))
    return (
        spark.readStream.format(source.name()).schema(schema).options(**options).load()
    )


def ingest_large_csv(
    lake: Lakehouse,
    table: Table,
    path: str,
    piece_bytes: int = PIECE_BYTES,
    pieces_at_once: int | None = None,
    name: str | None = None,
    delimiter: str = ",",
    after_commit: Callable[[float], None] = lambda progress: None,
    growing: bool = False,
) -> LoadCounts:
    """Append the remaining records of a CSV file that has the columns of ``table``, and return this run's counts.

    Each row tracks its ``file_name`` and ``record_no``, starting at 1 after the header. Records with a missing
    required field, invalid quoting, the wrong field count or a type mismatch go to the rejects table with both
    columns. Each commit covers ``pieces_at_once`` splits (four per core by default), after which
    ``after_commit`` is called with the fraction of the file loaded.

    The file is identified by ``name`` (its base name by default), so it can be moved. It is rejected if its size
    or its leading or trailing bytes have changed since an earlier load. With ``growing``, appends are allowed and
    an incomplete last record is deferred to a later run. A final run without ``growing`` completes the load.
    """
    if piece_bytes < 1 or (pieces_at_once is not None and pieces_at_once < 1):
        raise ValueError(
            "a piece has at least one byte, and a batch at least one piece"
        )
    spark = lake.spark
    file = CsvFile.open(Folder(spark, path).uri, table.columns, delimiter, growing)
    name = name or file.location.rpartition("/")[2]
    target_table, offset_key = (
        table.with_tracking({"file_name": S.STRING, RECORD_NO: S.LONG}),
        f"position_in:{name}",
    )
    lake.create_branch(S.BRONZE)
    lake.create_table(target_table, S.BRONZE)

    stored_offset = lake.marks(target_table, S.BRONZE).get(offset_key)
    fingerprint, *start_offset = (
        json.loads(stored_offset) if stored_offset else (file.stamp, *file.start)
    )
    if not file.continues(FileFingerprint(*fingerprint)):
        raise CatalogConstraintError(
            f"{name} has changed since it was loaded; give it another name to load it as well"
        )
    (boundaries,) = csv_pieces.find_split_boundaries(
        spark, [(file, RecordBoundary(*start_offset))], piece_bytes
    )
    boundary_by_count, offset, batch_counts = (
        {b.records: b for b in boundaries},
        boundaries[0],
        [LoadCounts(0, 0)],
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal offset, stored_offset
        # Concurrent writers for valid and rejected rows avoid a sort. This only affects the stream's own session.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
        )
        with layer_transaction(
            lake, S.BRONZE, f"Load batch {batch_id} of {name}"
        ) as transaction:
            if transaction.version(target_table).marks.get(offset_key) != stored_offset:
                raise ConcurrentWriteError(
                    f"another job has moved the position in {name}; run this one again"
                )
            records = csv_pieces.parse_records(batch_df, table.schema).withColumn(
                "file_name", F.lit(name)
            )
            batch_counts.append(_append(transaction, target_table, records))
            offset = boundary_by_count[offset.records + sum(batch_counts[-1])]
            stored_offset = json.dumps([file.stamp, *offset])
            transaction.mark(target_table, offset_key, stored_offset)
        log.info(
            "%s: %d records and %d of %d bytes are loaded",
            name,
            offset.records,
            offset.byte,
            file.size,
        )
        after_commit(offset.byte / file.size)

    if len(boundaries) > 1:
        stream = read_split_stream(
            spark,
            file,
            boundaries,
            pieces_at_once or 4 * spark.sparkContext.defaultParallelism,
        )
        query = stream.writeStream.foreachBatch(commit_batch).start(
            checkpointLocation=create_scratch_dir(spark, "offsets")
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return LoadCounts(*map(sum, zip(*batch_counts)))


def _append(transaction: Transaction, table: Table, records: DataFrame) -> LoadCounts:
    reject_reason = F.coalesce(
        FAULT, F.when(is_excluded(transaction.version(table), records), "withdrawn")
    )
    flagged_df = with_missing_fields(table, records.withColumn(FAULT, reject_reason))
    is_rejected = F.col(FAULT).isNotNull() | ~all_not_null(
        get_non_nullable_columns(table, records)
    )
    return transaction.append_sorted_out(
        table,
        Table.holding(rejects_table_name(table), flagged_df.schema),
        flagged_df,
        is_rejected,
    )


def _create_split_data_source() -> type[DataSource]:
    """Return the streaming data source class for CSV splits.

    The classes are nested so they are pickled by value: the stream planning process does not receive shipped code.
    """

    class SplitStreamReader(DataSourceStreamReader):
        def __init__(self, options: Mapping[str, str]):
            self._file = json.loads(options["file"])
            self._borders = json.loads(options["borders"])
            self._pieces_at_once, self._planned = (
                int(options["pieces_at_once"]),
                self._borders[0],
            )

        def initialOffset(self) -> dict:
            return {"border": self._borders[0]}

        def latestOffset(self) -> dict:
            end_idx = bisect_left(self._borders, self._planned) + self._pieces_at_once
            return {"border": self._borders[min(end_idx, len(self._borders) - 1)]}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            start_idx, end_idx = (
                bisect_left(self._borders, offset["border"]) for offset in (start, end)
            )
            self._planned = end["border"]
            return [
                InputPartition(split)
                for split in pairwise(self._borders[start_idx : end_idx + 1])
            ]

        def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
            module = import_module("tierlake.sources.csv_pieces")
            return module.read_split(
                module.CsvFile(*self._file),
                *(module.RecordBoundary(*boundary) for boundary in partition.value),
            )

    class SplitDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tierlake_csv_pieces"

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return SplitStreamReader(self.options)

    return SplitDataSource
