"""Convert crawls from the legacy ARC format to WARC, deduplicating payloads.

An ARC record is a header line followed by content. The header fields depend on the version the
file declares, and the last field is the content length. Records have no id, type or usable digest,
so these are derived deterministically from the available data.

The files are read twice. The first pass emits one small metadata row per capture, which Spark groups
by payload digest. In the second, each task converts one ARC file to one WARC file, given the list of
its captures that are revisits. Payloads are never shuffled.
"""

from __future__ import annotations

import hashlib
import io
import ipaddress
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import lru_cache
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.files import Folder
from tierlake.llm import salvage, warc
from tierlake.operators.skew import hash_salt, with_group_aggregates
from tierlake.scratch import materialize, materialized
from tierlake.tasks import create_file, open_file

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
# The atomic group commits to the first date, so a long non-header line is rejected in linear time.
_HEADER_PREFIX_PATTERN = (
    rb"(?>(?P<url>\S.*?) (?P<address>\S*) (?P<date>\d{8,17}|-) )(?P<content_type>.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?:-?\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}

# The standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BINARY_CONTENT_TYPE = "application/octet-stream"
_VERSION_BLOCK_PREFIX = b"filedesc:"
_DEFAULT_DATE = "1970-01-01T00:00:00Z"
_UNSAFE_IN_URI = re.compile(rb"[^\x21-\x7E]+")
_CAPTURES_SCHEMA = (
    "file string, number bigint, record_id string, record_type string, date string, target_uri string, "
    "http_headers string, payload_bytes bigint, payload_digest string, truncated boolean"
)
_RECORD_TYPES = ("response", "revisit", "resource", "metadata")


class Capture(NamedTuple):
    """An ARC record mapped to WARC fields. ``number`` is its zero-based index within the file."""

    number: int
    record_id: str
    record_type: str
    date: str
    target_uri: str | None
    address: str | None
    content_type: str
    headers: bytes
    payload: bytes
    truncated: bool


def convert_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    prefer: Column | None = None,
    level: int = 1,
) -> DataFrame:
    """Convert each ARC file at ``source`` to a ``.warc.gz`` in the ``target`` folder, at gzip ``level``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one keeps the
    payload and the rest become revisit records that refer to it. The original is the response with the
    smallest ``prefer``, an expression over the columns of ``list_captures``; by default the earliest.
    Ties are broken by the smaller record id.
    Returns one row per ``file`` with its ``warc_file`` and record counts by type, excluding ``warcinfo``.

    No data is dropped. Version blocks become ``warcinfo`` records, content other than HTTP or DNS responses
    becomes ``resource`` records, and unparsed bytes or corrupt gzip members become ``metadata`` records.
    Incomplete records are marked as truncated and excluded from deduplication. Invalid dates fall back to
    the file's date. Empty payloads get no special treatment. Reruns produce byte-identical output.
    """
    output_dir = Folder(spark, target).uri

    def convert_group(file_table: pa.Table, revisits_table: pa.Table) -> pa.Table:
        originals = dict(
            zip(
                revisits_table["number"].to_pylist(),
                revisits_table["original"].to_pylist(),
            )
        )
        return pa.Table.from_pylist(
            [_convert_file(file_table["file"][0].as_py(), output_dir, originals, level)]
        )

    files_df = warc.list_archive_files(spark, source)
    with materialized(list_captures(spark, source)) as captures_df:
        revisits_df = _find_revisits(
            captures_df, min_revisit_bytes, F.col("date") if prefer is None else prefer
        )
        # The rows are small but expensive to process, so AQE must not coalesce the partitions.
        num_partitions = max(2 * files_df.count(), 1)
        grouped_by_file = [
            df.repartition(num_partitions, "file").groupBy("file")
            for df in (files_df, revisits_df)
        ]
        report_schema = ", ".join(
            [
                "file string, warc_file string",
                *(f"{record_type} bigint" for record_type in _RECORD_TYPES),
            ]
        )
        return materialize(
            grouped_by_file[0]
            .cogroup(grouped_by_file[1])
            .applyInArrow(convert_group, report_schema)
        )


def list_captures(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per record in the plain or compressed ARC files at ``location``, without payloads.

    The columns are ``file``, ``number``, ``record_id``, ``record_type``, ``date`` (in WARC format),
    ``target_uri``, ``http_headers``, ``payload_bytes``, ``payload_digest`` and ``truncated``.
    """

    def read_metadata(file: str) -> Iterator[tuple]:
        for c in read_captures(_read_segments(file), file):
            record_fields = (
                file,
                c.number,
                c.record_id,
                c.record_type,
                c.date,
                c.target_uri,
            )
            yield *record_fields, c.headers.decode("latin-1"), len(
                c.payload
            ), warc.digest(c.payload), c.truncated

    return warc.scan_files(
        warc.list_archive_files(spark, location), read_metadata, _CAPTURES_SCHEMA
    )


def read_captures(segments: Iterable[BinaryIO | bytes], file: str) -> Iterator[Capture]:
    """Parse an ARC file's records from its segments: readable streams and the unreadable bytes between them."""
    reader = _ArcReader(file)
    for segment in segments:
        yield from (
            [reader.unparsed(segment)]
            if isinstance(segment, bytes)
            else reader.records(segment)
        )


class _ArcReader:
    """Parser for one ARC file that numbers its records and tracks the latest version block."""

    def __init__(self, file: str):
        self._file = file
        self._version = 1
        self._date = _DEFAULT_DATE
        self._numbers = count()

    def records(self, stream: BinaryIO) -> Iterator[Capture]:
        """Yield the records in ``stream``, resuming at the next header line after unparseable bytes."""
        unparsed_bytes = bytearray()
        while True:
            line = stream.readline(warc.MAX_LINE_BYTES)
            # Parse version block headers with the more permissive v1 pattern, as their version is not yet known.
            header = _HEADER_PATTERNS[
                1 if line.startswith(_VERSION_BLOCK_PREFIX) else self._version
            ].fullmatch(line)
            if line and not header and len(unparsed_bytes) < warc.MAX_LINE_BYTES:
                unparsed_bytes += line
                continue
            if unparsed_bytes.strip():
                yield self.unparsed(bytes(unparsed_bytes))
            unparsed_bytes = bytearray(b"" if header else line)
            if not line:
                return
            if header:
                yield self._capture(
                    header, warc.read_block(stream, int(header["length"]))
                )

    def unparsed(self, content: bytes) -> Capture:
        return Capture(
            *self._identity(),
            "metadata",
            self._date,
            None,
            None,
            _BINARY_CONTENT_TYPE,
            b"",
            content,
            False,
        )

    def _capture(self, header: re.Match, content: bytes) -> Capture:
        is_truncated = len(content) < int(header["length"])
        date = _to_warc_date(header["date"]) or self._date
        uri = _escape_uri(header["url"])
        if header["url"].startswith(_VERSION_BLOCK_PREFIX) and content[:2] in (
            b"1 ",
            b"2 ",
        ):
            self._version, self._date = int(content[:1]), date
            record_type = "warcinfo"
            content_type = "application/warc-fields"
            content = _build_warcinfo_fields(uri, content)
        else:
            record_type, content_type = _classify_capture(
                uri, header["content_type"], content
            )
        parts = (
            warc.split_http(content) if record_type == "response" else (b"", content)
        )
        return Capture(
            *self._identity(),
            record_type,
            date,
            uri,
            _parse_ip_address(header["address"]),
            content_type,
            *parts,
            is_truncated,
        )

    def _identity(self) -> tuple[int, str]:
        record_number = next(self._numbers)
        return (
            record_number,
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self._file}#{record_number}')}>",
        )


def _read_segments(file: str) -> Iterator[BinaryIO | bytes]:
    """Yield the segments of the file at this URI, detecting gzip by leading bytes and falling back to the extension."""
    with open_file(unquote(file)) as raw_stream:
        stream = io.BufferedReader(raw_stream, warc.MAX_LINE_BYTES)
        prefix = stream.peek()
        is_gzip = prefix.startswith(salvage.GZIP_MAGIC) or (
            file.endswith(".gz") and not _HEADER_PATTERNS[1].match(prefix)
        )
        yield from salvage.iter_gzip_segments(stream) if is_gzip else [stream]


def _classify_capture(
    uri: str, declared_type: bytes, content: bytes
) -> tuple[str, str]:
    """Return the WARC record type and content type of a capture."""
    if content.startswith(b"HTTP/"):
        return "response", "application/http;msgtype=response"
    if uri.startswith("dns:"):
        return "response", "text/dns"
    is_mime_type = (
        b"/" in declared_type
        and declared_type.isascii()
        and declared_type.decode().isprintable()
    )
    return "resource", declared_type.decode() if is_mime_type else _BINARY_CONTENT_TYPE


def _to_warc_date(arc_date: bytes) -> str | None:
    """Convert an ARC date to WARC format, or return None if it is invalid.

    ARC dates are in UTC. Some omit the time or the seconds, and some include milliseconds.
    """
    padded = arc_date.decode().ljust(14, "0")
    try:
        return f"{datetime.fromisoformat(f'{padded[:8]}T{padded[8:14]}').isoformat()}Z"
    except ValueError:
        return None


def _escape_uri(url: bytes) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]).encode(), url).decode()


@lru_cache(maxsize=4096)
def _parse_ip_address(text: bytes) -> str | None:
    """Parse an IP address, returning None if it is invalid or a placeholder such as 0.0.0.0."""
    try:
        address = ipaddress.ip_address(text.decode())
    except ValueError:
        return None
    return None if address.is_unspecified else str(address)


def _build_warcinfo_fields(uri: str, version_block: bytes) -> bytes:
    """Build the content of a ``warcinfo`` record from an ARC version block."""
    fields = [b"format: WARC File Format 1.1", b"source: " + uri.encode()]
    fields += [
        b"arc-version-block: " + line
        for line in version_block.splitlines()
        if line.strip()
    ]
    return b"".join(field + b"\r\n" for field in fields)


def _find_revisits(captures_df: DataFrame, min_bytes: int, prefer: Column) -> DataFrame:
    """Return the ``file`` and ``number`` of each capture with a duplicate payload, and the ``original`` it refers to."""
    candidates_df = captures_df.filter(
        f"record_type = 'response' AND NOT truncated AND payload_bytes >= {int(min_bytes)}"
    )
    record_id = F.col("record_id")
    original_agg = F.min, F.struct(
        prefer.alias("preference"), "record_id", "target_uri", "date"
    )
    with_original_df = with_group_aggregates(
        candidates_df,
        ["payload_digest", "payload_bytes"],
        hash_salt(record_id),
        original=original_agg,
    )
    duplicates_df = with_original_df.filter(F.col("original.record_id") != record_id)
    return duplicates_df.select(
        "file", "number", F.col("original").dropFields("preference").alias("original")
    )


def _convert_file(
    file: str, output_dir: str, originals: Mapping[int, dict], level: int
) -> dict:
    stem = re.sub(
        r"[^\w-]+",
        "_",
        re.sub(r"(\.arc)?(\.gz)?$", "", file.rpartition("/")[2]),
        flags=re.ASCII,
    )
    # Prefix a hash of the full URI, since files in different folders may share a name.
    filename = f"{hashlib.sha256(file.encode()).hexdigest()[:16]}-{stem[:128]}.warc.gz"
    record_counts, warcinfo_id = Counter(), None
    with create_file(output_dir, filename) as output:
        for capture in read_captures(_read_segments(file), file):
            warcinfo_id = (
                capture.record_id if capture.record_type == "warcinfo" else warcinfo_id
            )
            fields, block = _to_warc_record(
                capture, originals.get(capture.number), warcinfo_id, filename
            )
            output.write(warc.compress_record(fields, block, level))
            record_counts[fields["WARC-Type"]] += 1
    return {
        "file": file,
        "warc_file": f"{output_dir}/{filename}",
        **{record_type: record_counts[record_type] for record_type in _RECORD_TYPES},
    }


def _to_warc_record(
    capture: Capture, original: dict | None, warcinfo_id: str | None, filename: str
) -> tuple[dict, bytes]:
    """Return a capture's WARC header fields and content block, as a revisit record if ``original`` is given."""
    fields = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "Content-Type": capture.content_type,
    }
    if capture.record_type == "warcinfo":
        return {**fields, "WARC-Filename": filename}, capture.payload
    fields |= {
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Target-URI": capture.target_uri,
        "WARC-IP-Address": capture.address,
        "WARC-Payload-Digest": f"sha1:{warc.digest(capture.payload)}",
        "WARC-Truncated": "unspecified" if capture.truncated else None,
    }
    if not original:
        return fields, capture.headers + capture.payload
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields, capture.headers
