"""Write individual WARC (ISO 28500) records and read web archives as DataFrames.

A record consists of a version line, header fields, a blank line, and a *block* of the declared length.
The block of an HTTP response contains its headers followed by its *payload*. A *revisit* record has only
the headers and references the record that stores the same payload.

Each file is streamed record by record in a single task, so a task's memory is bounded by its largest
record. Executors must be able to access the files through ``pyarrow.fs``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.errors import TierlakeError
from tierlake.llm import salvage
from tierlake.operators.skew import SALT_COLUMN, hash_salt
from tierlake.tasks import open_file, distribute_package

# Maximum number of bytes read for one line of a record header.
MAX_LINE_BYTES = 1 << 20

_BATCH_BYTES = 8 << 20
_VERSION_PREFIX = b"WARC/"
_SUPPORTED_DIGESTS = ("sha1", "sha256", "sha512")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_RECORD_SCHEMA = (
    "file string, number bigint, record_id string, record_type string, date string, target_uri string, "
    "refers_to string, http_headers string, payload_bytes bigint, payload_digest string, intact boolean, payload binary"
)


def read_warc(
    spark: SparkSession,
    location: str,
    include_payload: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``location``, returning one row per record.

    The columns are ``file``, ``number`` (the record's index in the file), ``record_id``, ``record_type``,
    ``date``, ``target_uri``, ``refers_to``, ``http_headers``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1) and, optionally, ``payload``. ``intact`` is false if the block does not match its declared
    SHA-1 or SHA-2 digest (base16, base32 or base64). Revisits have their declared digest and no payload;
    see ``resolve_revisits``. An empty file or folder produces no rows.

    In ``strict`` mode, unparseable bytes or a corrupt gzip member fail the job. Otherwise they become the
    payload of a row with a null type and ``intact`` set to false, and reading resumes at the next record.
    """

    def read_rows(file: str) -> Iterator[tuple]:
        records = (
            record
            for segment in _iter_file_segments(file, strict)
            for record in parse_records(segment)
        )
        for index, (fields, block) in enumerate(records):
            if strict and not fields:
                raise TierlakeError(f"record {index} of {file} is no WARC record")
            yield file, index, *_record_to_row(fields, block, include_payload)

    raw_df = scan_files(list_archive_files(spark, location), read_rows, _RECORD_SCHEMA)
    records_df = raw_df.withColumn(
        "date", F.rtrim("date", F.lit("Z")).try_cast("timestamp_ntz")
    )
    return records_df if include_payload else records_df.drop("payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null if there is none.

    The join is salted to handle skew. Each original is replicated once per salt value used by its revisits,
    so even an error page that makes up a third of a crawl is resolved across many tasks.
    """
    record_id = F.col("record_id")
    # Give other records a non-matching join key, which partitions more evenly than null would.
    join_key = F.coalesce("refers_to", F.concat(F.lit(" "), record_id))
    salted_df = records.withColumns(
        {SALT_COLUMN: hash_salt(record_id), "_wanted": join_key}
    )
    salts_df = (
        salted_df.where("refers_to IS NOT NULL")
        .select("_wanted", SALT_COLUMN)
        .distinct()
    )
    originals_df = records.groupBy(record_id.alias("_wanted")).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    return salted_df.join(
        salts_df.join(originals_df, "_wanted"), ["_wanted", SALT_COLUMN], "left"
    ).select(*records.columns, "original")


def http_header(headers: Column, name: str) -> Column:
    """Extract the value of the first HTTP header matching ``name`` (case-insensitive), or null."""
    return F.nullif(
        F.regexp_extract(headers, rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def list_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """List each ``file`` at or under ``location`` without opening it. Files are assigned to tasks by size."""
    distribute_package(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files_df.select(F.col("_metadata.file_path").alias("file"))


def scan_files(
    files_df: DataFrame, read_rows: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``read_rows`` to each ``file``, emitting the rows in Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch["file"].to_pylist()
            for row in read_rows(file)
        ):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return files_df.mapInArrow(scan_partition, spark_schema)


def parse_records(segment: BinaryIO | bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and block. Unparseable bytes have no fields."""
    if isinstance(segment, bytes):
        yield {}, segment
        return
    buffer = bytearray()
    while line := segment.readline(MAX_LINE_BYTES):
        if line.startswith(_VERSION_PREFIX) or len(buffer) > _BATCH_BYTES:
            yield from _iter_unparsed_content(buffer)
            buffer.clear()
        buffer += line
        if line.isspace() and buffer.startswith(_VERSION_PREFIX):
            fields = _parse_header_fields(buffer)
            if _CONTENT_LENGTH_PATTERN.fullmatch(
                length := fields.get("content-length", "")
            ):
                yield fields, read_block(segment, int(length))
            else:
                yield from _iter_unparsed_content(buffer)
            buffer.clear()
    yield from _iter_unparsed_content(buffer)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or until EOF, in chunks so a corrupt length cannot allocate more than the file holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (including the blank line) and payload. A non-response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _BLANK_LINE_PATTERN.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def digest(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Empty fields are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), level, wbits=31
    )


def _iter_file_segments(uri: str, strict: bool) -> Iterator[BinaryIO | bytes]:
    """Yield the content of the file at ``uri``, which may be uncompressed, gzipped whole, or gzipped per record."""
    with open_file(unquote(uri)) as raw:
        prefix = raw.read(len(_VERSION_PREFIX))
        raw.seek(0)
        is_gzip = prefix.startswith(salvage.GZIP_MAGIC) or (
            uri.endswith(".gz") and prefix not in (b"", _VERSION_PREFIX)
        )
        stream = io.BufferedReader(
            pa.CompressedInputStream(raw, "gzip") if is_gzip and strict else raw,
            MAX_LINE_BYTES,
        )
        yield from (
            salvage.iter_gzip_segments(stream) if is_gzip and not strict else [stream]
        )


def _iter_unparsed_content(
    content: bytearray,
) -> Iterator[tuple[dict[str, str], bytes]]:
    if content.strip():
        yield {}, bytes(content)


def _parse_header_fields(header: bytearray) -> dict[str, str]:
    """Parse WARC header fields. A line that starts with whitespace continues the previous field."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").rstrip().split("\n")[1:]:
        if line.startswith((" ", "\t")):
            fields[name] = f"{fields.get(name, '')} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _matches_digest(digest_field: str, block: bytes) -> bool:
    """Check ``block`` against a digest such as ``sha256:9f86...``. Unsupported algorithms pass unverified."""
    label, _, expected = digest_field.rstrip("=").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _SUPPORTED_DIGESTS:
        return True
    actual = hashlib.new(algorithm, block).digest()
    encoders = (
        base64.b32encode,
        base64.b16encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    )
    return any(
        expected.upper() == encoder(actual).decode().rstrip("=").upper()
        for encoder in encoders
    )


def _normalize_digest(digest_field: str) -> str | None:
    """Strip the algorithm prefix from a declared digest and convert SHA-1 values to the format of ``digest``."""
    value = digest_field.partition(":")[2]
    if re.fullmatch("[0-9A-Fa-f]{40}", value):
        return base64.b32encode(bytes.fromhex(value)).decode()
    return value.upper() if len(value) == 32 else value or None


def _record_to_row(
    fields: Mapping[str, str], block: bytes, include_payload: bool
) -> tuple:
    record_type = fields.get("warc-type")
    headers, payload = (
        split_http(block) if record_type in ("response", "revisit") else (b"", block)
    )
    intact = len(block) == int(fields.get("content-length", -1)) and _matches_digest(
        fields.get("warc-block-digest", ""), block
    )
    if record_type == "revisit":
        size = None
        payload_digest = _normalize_digest(fields.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        payload_digest = digest(payload)
    field_values = map(
        fields.get,
        (
            "warc-record-id",
            "warc-type",
            "warc-date",
            "warc-target-uri",
            "warc-refers-to",
        ),
    )
    return (
        *field_values,
        headers.decode("latin-1") or None,
        size,
        payload_digest,
        intact,
        payload if include_payload else None,
    )
