"""Parallel reader for large CSV files with multiline records.

Spark reads such a file in a single task, because a reader that starts mid-file cannot know whether it
is inside quotes. Here a first pass scans each byte range under both assumptions. The quote state at
the end of one range then determines which applies to the next, giving each range its record
boundaries and the count of preceding records. A *split* (or *piece*) is the data between two such
boundaries. Any task can parse it independently and number its records. This is the two-pass method
in Ge et al., "Speculative distributed CSV data parsing for big data analytics" (2019).

Files are UTF-8 with a header, quoted as in RFC 4180, except that a quote within an unquoted field is a
literal character. Lines end in LF or CRLF, and blank lines are skipped. An unquoted empty field is
null, and a quoted one is an empty string.
"""

from __future__ import annotations

import csv
import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tierlake.errors import MalformedFileError
from tierlake.frames import create_local_df
from tierlake.functions.columns import quoted, sql_text
from tierlake.tasks import open_file, distribute_package

PIECE_BYTES = 32 << 20

# A longer record is treated as an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

# Metadata columns: the record's number in its file and, if it is malformed, the error reason and raw text.
RECORD_NO = "record_no"
FAULT = "fault"
RECORD = "record"

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_EDGE_BYTES = 1 << 16
_HEADERS_AT_ONCE = 64
_COMPRESSED = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
_FILE = (
    "struct<location: string, size: bigint, width: int, delimiter: string, header_end: bigint, "
    "digest: string, is_growing: boolean>"
)
_BORDER = "struct<byte: bigint, records: bigint>"
_READING = pa.struct(
    {"records": pa.int64(), "last_end": pa.int64(), "ends_quoted": pa.bool_()}
)
_SEEN = pa.schema(
    {"number": pa.int64(), "first": pa.int64(), "readings": pa.list_(_READING)}
)


class RecordBoundary(NamedTuple):
    """The ``byte`` offset just after a record or the header, and the number of ``records`` before it."""

    byte: int
    records: int


class FileFingerprint(NamedTuple):
    """A file's state when it was opened. ``digest`` is a hash of its leading and trailing bytes."""

    size: int
    digest: str
    is_growing: bool


class CsvFile(NamedTuple):
    """A CSV file with a validated header, limited to its size when opened. While it grows, only LF ends a record."""

    location: str
    size: int
    width: int
    delimiter: str
    header_end: int
    digest: str
    is_growing: bool

    @classmethod
    def open(
        cls,
        location: str,
        columns: Sequence[str],
        delimiter: str = ",",
        is_growing: bool = False,
    ) -> CsvFile:
        if len(delimiter.encode()) != 1 or delimiter in '"\r\n':
            raise ValueError(
                "the delimiter must be one ASCII character, and no quote or line break"
            )
        with open_file(location) as file:
            size = file.size()
            line, line_feed, _ = file.read_at(min(size, _EDGE_BYTES), 0).partition(
                b"\n"
            )
            if is_growing and not line_feed and size < _EDGE_BYTES:
                size = 0
            digest = _compute_digest(file, size)
        header = next(
            csv.reader(
                [line.decode("utf-8-sig", "replace").replace("\r", "")],
                delimiter=delimiter,
            ),
            [],
        )
        if size and [name.lower() for name in header] != [
            name.lower() for name in columns
        ]:
            raise MalformedFileError(
                f"{location} has the header {line[:500]!r}, not the columns {list(columns)}"
            )
        return cls(
            location,
            size,
            len(columns),
            delimiter,
            min(len(line) + 1, size),
            digest,
            is_growing,
        )

    @property
    def start(self) -> RecordBoundary:
        return RecordBoundary(self.header_end, 0)

    @property
    def stamp(self) -> FileFingerprint:
        return FileFingerprint(self.size, self.digest, self.is_growing)

    def continues(self, previous: FileFingerprint) -> bool:
        """Return whether the file still matches ``previous``. Appends are allowed only if it is marked as growing."""
        if self.size == previous.size:
            return self.digest == previous.digest
        if self.size < previous.size or not (self.is_growing or previous.is_growing):
            return False
        with open_file(self.location) as file:
            is_last_record_complete = (
                previous.is_growing or file.read_at(1, previous.size - 1) == b"\n"
            )
            return (
                is_last_record_complete
                and _compute_digest(file, previous.size) == previous.digest
            )


def find_split_boundaries(
    spark: SparkSession,
    files: Sequence[tuple[CsvFile, RecordBoundary]],
    piece_bytes: int = PIECE_BYTES,
) -> list[list[RecordBoundary]]:
    """Return the split boundaries of each file, from the given boundary to the end of the file.

    A complete file that ends inside quotes raises ``MalformedFileError``. The last boundary of a growing
    file precedes its incomplete record. Only a few numbers per split are collected to the driver.
    """
    distribute_package(spark)

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (span for batch in batches for span in batch.to_pylist()):
            scan = _ByteRange.of_range(
                CsvFile(**span.pop("file")), span["first"], span.pop("end")
            ).readings()
            yield pa.RecordBatch.from_pylist([span | scan], _SEEN)

    spans = [
        (file_idx, file, offset, min(offset + piece_bytes, file.size))
        for file_idx, (file, start) in enumerate(files)
        for offset in range(start.byte, file.size, piece_bytes)
    ]
    size = sum(file.size - start.byte for file, start in files)
    spans_df = _distribute_to_tasks(
        spark,
        spans,
        f"number bigint, file {_FILE}, first bigint, end bigint",
        size / piece_bytes,
    )
    scans = spans_df.mapInArrow(scan_ranges, from_arrow_schema(_SEEN)).toArrow()
    sorted_scans = scans.sort_by(
        [("number", "ascending"), ("first", "ascending")]
    ).to_pylist()
    file_scans = {
        file_idx: list(group)
        for file_idx, group in groupby(sorted_scans, itemgetter("number"))
    }
    return [
        list(_borders(file, start, file_scans.get(file_idx, ())))
        for file_idx, (file, start) in enumerate(files)
    ]


def read_split(
    file: CsvFile, first: RecordBoundary, end: RecordBoundary
) -> Iterator[pa.RecordBatch]:
    """Yield the records between two boundaries as strings, in batches that follow ``raw_schema``."""
    byte_range = _ByteRange.of_range(file, first.byte, end.byte)
    starts, ends, is_misquoted, has_wrong_field_count = byte_range.records(file.width)
    if len(ends) != end.records - first.records:
        raise MalformedFileError(f"{file.location} has changed while it was being read")
    record_numbers = np.arange(first.records, end.records) + 1
    schema = raw_schema(file.width)
    is_malformed = is_misquoted | has_wrong_field_count
    if is_malformed.any():
        errors = np.where(is_misquoted[is_malformed], "quoting", "field_count")
        raw_records = [
            byte_range.blank_out(*span)
            for span in zip(starts[is_malformed], ends[is_malformed])
        ]
        null_fields = [pa.nulls(len(raw_records), pa.string())] * file.width
        yield pa.record_batch(
            [record_numbers[is_malformed], errors, raw_records, *null_fields],
            schema=schema,
        )
    if not is_malformed.all():
        fields = byte_range.parse(schema.names[-file.width :])
        nulls = pa.nulls(len(fields), pa.string())
        yield from pa.table(
            [record_numbers[~is_malformed], nulls, nulls, *fields.columns],
            schema=schema,
        ).to_batches()


def raw_schema(width: int) -> pa.Schema:
    """Return the raw record schema: record number, error and raw text (if unparseable), and ``width`` fields."""
    string_columns = FAULT, RECORD, *(f"_{n}" for n in range(width))
    return pa.schema(
        {RECORD_NO: pa.int64(), **dict.fromkeys(string_columns, pa.string())}
    )


def parse_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast raw records, returning ``RECORD_NO``, the ``schema`` columns, ``FAULT`` and ``RECORD``.

    ``FAULT`` is ``field_count``, ``quoting`` if text follows a closing quote, or the names of the columns
    that failed to cast. Both ``FAULT`` and ``RECORD`` are null for valid records. An unclosed quote merges
    all lines up to the next quote into one record. Supports both batch and streaming DataFrames.
    """
    raw_columns = {field.name: f"_{n}" for n, field in enumerate(schema)}
    cast_exprs = {
        name: (
            f"try_validate_utf8({raw_columns[name]})"
            if dtype == "string"
            else f"try_cast({raw_columns[name]} AS {dtype})"
        )
        for name, dtype in (
            (field.name, field.dataType.simpleString()) for field in schema
        )
    }
    typed_df = raw_df.selectExpr(
        "*", *(f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items())
    )
    cast_failed = {
        name: f"{quoted(name)} IS NULL AND {raw_column} <> ''"
        for name, raw_column in raw_columns.items()
    }
    failed_columns = ", ".join(
        f"IF({condition}, {sql_text(name)}, NULL)"
        for name, condition in cast_failed.items()
    )
    error = f"coalesce({FAULT}, IF({' OR '.join(cast_failed.values())}, concat_ws(',', {failed_columns}), NULL))"
    csv_expr = (
        f"""to_csv(struct({", ".join(raw_columns.values())}), map('escape', '"'))"""
    )
    record = f"IF({FAULT} IS NULL, NULL, coalesce({RECORD}, {csv_expr})) AS {RECORD}"
    return typed_df.withColumn(FAULT, F.expr(error)).selectExpr(
        RECORD_NO, *map(quoted, raw_columns), FAULT, record
    )


def read_csv_splits(
    spark: SparkSession,
    path: str,
    schema: StructType,
    piece_bytes: int = PIECE_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Read a CSV file or directory in parallel splits. See ``parse_records`` for the output columns."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from read_split(
                CsvFile(**split["file"]),
                RecordBoundary(**split["first"]),
                RecordBoundary(**split["end"]),
            )

    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        files = list(
            pool.map(
                lambda file: CsvFile.open(file, schema.fieldNames(), delimiter),
                list_files(spark, path),
            )
        )
    boundaries = find_split_boundaries(
        spark, [(file, file.start) for file in files], piece_bytes
    )
    splits = [
        (file, *split)
        for file, file_boundaries in zip(files, boundaries)
        for split in pairwise(file_boundaries)
    ]
    size = sum(file.size for file in files)
    splits_df = _distribute_to_tasks(
        spark,
        splits,
        f"file {_FILE}, first {_BORDER}, end {_BORDER}",
        size / piece_bytes,
    )
    return parse_records(
        splits_df.mapInArrow(read_splits, from_arrow_schema(raw_schema(len(schema)))),
        schema,
    )


def require_valid_records(records: DataFrame) -> DataFrame:
    """Select only the declared columns of parsed records. A malformed record fails the job."""
    raise_expr = f"raise_error(concat('record ', {RECORD_NO}, ' is malformed (', {FAULT}, '): ', left({RECORD}, 200)))"
    columns = [quoted(name) for name in records.columns[1:-2]]
    return records.selectExpr(
        *(f"IF({FAULT} IS NULL, {name}, {raise_expr}) AS {name}" for name in columns)
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the fully qualified paths of the files that Spark would read at ``path``."""
    return sorted(map(unquote, spark.read.text(path).inputFiles()))


def is_splittable(locations: Iterable[str]) -> bool:
    """Return whether all files are uncompressed. Compressed files can only be read from the start."""
    return not any(location.endswith(_COMPRESSED) for location in locations)


def _distribute_to_tasks(
    spark: SparkSession, rows: Sequence[tuple], fields: str, full_pieces: float
) -> DataFrame:
    """Distribute ``rows`` round-robin over one partition per full split, so that small files share tasks.

    Use at least one partition per core, as long as there are enough rows.
    """
    num_tasks = (
        min(
            max(math.ceil(full_pieces), spark.sparkContext.defaultParallelism),
            len(rows),
        )
        or 1
    )
    assigned_df = create_local_df(
        spark,
        ((n % num_tasks, *row) for n, row in enumerate(rows)),
        f"task int, {fields}",
    )
    return assigned_df.repartitionById(num_tasks, "task").drop("task")


def _compute_digest(source: pa.NativeFile, size: int) -> str:
    """Hash only the head and tail of the first ``size`` bytes."""
    edge_bytes = min(size, _EDGE_BYTES)
    return hashlib.sha256(
        source.read_at(edge_bytes, 0) + source.read_at(edge_bytes, size - edge_bytes)
    ).hexdigest()[:16]


def _skip_quote_run(source: pa.NativeFile, offset: int, size: int) -> int:
    """Return ``offset``, advanced to the end of the run if it falls between consecutive quotes."""
    while True:
        lookahead = source.read_at(min(_EDGE_BYTES, size - offset + 1), offset - 1)
        if (num_quotes := len(lookahead) - len(lookahead.lstrip(b'"'))) < 2:
            return offset
        offset += num_quotes - 1


def _borders(
    file: CsvFile, border: RecordBoundary, scans: Iterable[dict]
) -> Iterator[RecordBoundary]:
    """Yield boundaries by propagating the quote state across ranges. A range within a single record yields none."""
    yield border
    in_quotes = False
    for scan in scans:
        result = scan["readings"][in_quotes]
        if scan["first"] - border.byte > MAX_RECORD_BYTES:
            break
        if result["last_end"] >= 0:
            yield (
                border := RecordBoundary(
                    min(result["last_end"], file.size),
                    border.records + result["records"],
                )
            )
        in_quotes = result["ends_quoted"]
    if file.size - border.byte > (MAX_RECORD_BYTES if file.is_growing else 0):
        raise MalformedFileError(
            f"the record at byte {border.byte} of {file.location} does not end"
        )


class _QuoteRuns(NamedTuple):
    """The runs of consecutive quotes in a range, and whether each follows a delimiter or a line feed."""

    starts: np.ndarray
    ends: np.ndarray
    may_open: np.ndarray

    def states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether the bytes before each run, and those after the last run, are inside quotes.

        An even-length run leaves the state unchanged. An odd-length run closes an open quoted field, or else opens
        one if ``may_open`` is set. The state is thus the parity of the odd runs since the last one that cannot open.
        """
        is_odd = (self.ends - self.starts) % 2 == 1
        toggles = np.cumsum(np.append(starts_in_quotes, is_odd))
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, is_odd & ~self.may_open)
        )
        return (toggles - toggles_at_reset) % 2 == 1


class _ByteRange:
    """A byte range with two bytes of lookbehind and one of lookahead. A complete file is padded with a final LF."""

    _BEFORE = 2

    def __init__(self, data: np.ndarray, first: int, delimiter: str):
        self._data, self._offset, self._delimiter = (
            data,
            first - self._BEFORE,
            delimiter,
        )

    @classmethod
    def of_range(cls, file: CsvFile, first: int, end: int) -> _ByteRange:
        """Read a byte range from ``file``. A run of quotes belongs to the range in which it starts."""
        is_last = end == file.size and not file.is_growing
        with open_file(file.location) as source:
            first, end = (
                _skip_quote_run(source, offset, file.size) for offset in (first, end)
            )
            content = source.read_at(
                cls._BEFORE + min(end + 1, file.size) - first, first - cls._BEFORE
            )
        data = np.full(cls._BEFORE + end - first + 1 + is_last, _LINE_FEED, np.uint8)
        data[: len(content)] = np.frombuffer(content, np.uint8)
        return cls(data, first, file.delimiter)

    def readings(self) -> dict:
        """Return the record count, last line end and final quote state, starting outside and then inside quotes."""
        line_feeds, results = self._find(_LINE_FEED), []
        for states in map(self._quotes.states, (False, True)):
            ends = self._bare(line_feeds, states)
            results.append(
                {
                    "records": int((~self._is_blank(ends)).sum()),
                    "last_end": int(ends[-1] + 1 + self._offset) if len(ends) else -1,
                    "ends_quoted": bool(states[-1]),
                }
            )
        return {"readings": results}

    def records(
        self, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return record start and end offsets, and masks for invalid quoting and a field count other than ``width``.

        The parser would treat a lone unquoted carriage return as a line end, so that is also a field count error.
        """
        quotes = self._quotes
        states = self._quotes.states(False)
        line_ends, cr_offsets, delimiters = (
            self._bare(self._find(byte), states)
            for byte in (_LINE_FEED, _RETURN, ord(self._delimiter))
        )
        is_record = ~self._is_blank(line_ends)
        starts = np.append(self._BEFORE, line_ends[:-1] + 1)[is_record]
        ends = line_ends[is_record]

        def count_per_record(places: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(places, ends), prepend=0)

        quoted_field_ends = quotes.ends[(states[:-1] | quotes.may_open) & ~states[1:]]
        quote_errors = quoted_field_ends[
            ~np.isin(
                self._data[quoted_field_ends],
                [_LINE_FEED, _RETURN, ord(self._delimiter)],
            )
        ]
        has_lone_cr = (
            count_per_record(cr_offsets[self._data[cr_offsets + 1] != _LINE_FEED]) > 0
        )
        return (
            starts,
            ends,
            count_per_record(quote_errors) > 0,
            has_lone_cr | (count_per_record(delimiters) != width - 1),
        )

    def blank_out(self, start: int, end: int) -> str:
        """Overwrite a record with line feeds so the parser skips it, and return its original text."""
        text = (
            self._data[start:end].tobytes().decode(errors="replace").removesuffix("\r")
        )
        self._data[start:end] = _LINE_FEED
        return text

    def parse(self, names: Sequence[str]) -> pa.Table:
        """Parse the split into string columns, starting at the preceding LF so no data is mistaken for a BOM."""
        buffer = pa.py_buffer(self._data[self._BEFORE - 1 : -1])
        return arrow_csv.read_csv(
            buffer,
            arrow_csv.ReadOptions(
                use_threads=False, block_size=buffer.size + 1, column_names=names
            ),
            arrow_csv.ParseOptions(delimiter=self._delimiter, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                check_utf8=False,
                column_types=dict.fromkeys(names, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )

    @cached_property
    def _quotes(self) -> _QuoteRuns:
        offsets = self._find(_QUOTE)
        starts, last_quotes = (
            offsets[self._data[offsets + step] != _QUOTE] for step in (-1, 1)
        )
        return _QuoteRuns(
            starts,
            last_quotes + 1,
            np.isin(self._data[starts - 1], [_LINE_FEED, ord(self._delimiter)]),
        )

    def _find(self, byte: int) -> np.ndarray:
        return np.flatnonzero(self._data[self._BEFORE : -1] == byte) + self._BEFORE

    def _bare(self, places: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the offsets in ``places`` that are outside quotes."""
        return places[~states[np.searchsorted(self._quotes.starts, places)]]

    def _is_blank(self, ends: np.ndarray) -> np.ndarray:
        prev_bytes = self._data[ends - 1]
        return (prev_bytes == _LINE_FEED) | (prev_bytes == _RETURN) & (
            self._data[ends - 2] == _LINE_FEED
        )
