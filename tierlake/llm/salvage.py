"""Recover readable data from a corrupt gzip file.

Crawlers compress each record as a separate gzip *member*, so a flipped bit or an interrupted write
only has to lose that record. Each member's content is buffered until its checksum is verified. After a
corrupt member, reading resumes at the next one that decompresses.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

# Start of a gzip member header: two magic bytes, then the compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

# Larger members, such as a file compressed as a single member, are streamed before their checksum is verified.
_MAX_BUFFER_BYTES = 8 << 20
_READ_BYTES = 1 << 16


def iter_gzip_segments(fileobj: BinaryIO) -> Iterator[BinaryIO | bytes]:
    """Yield, in file order, a decompressed stream for each run of valid members and the raw bytes of corrupt ones.

    A member truncated by the end of the file yields its partial content.
    """
    for is_valid, group in groupby(_pieces(fileobj), itemgetter(0)):
        chunks = map(itemgetter(1), group)
        yield from (
            [io.BufferedReader(_ChainedStream(chunks), _READ_BYTES)]
            if is_valid
            else chunks
        )


def _pieces(fileobj: BinaryIO) -> Iterator[tuple[bool, bytes]]:
    start, file_size = 0, fileobj.seek(0, io.SEEK_END)
    while start < file_size:
        fileobj.seek(start)
        decompressor = zlib.decompressobj(wbits=31)
        buffer = bytearray()
        try:
            while not decompressor.eof and (data := fileobj.read(_READ_BYTES)):
                if len(buffer) > _MAX_BUFFER_BYTES:
                    yield True, buffer
                    buffer = bytearray()
                buffer += decompressor.decompress(data)
        except zlib.error:
            buffer.clear()
        end = (
            fileobj.tell() - len(decompressor.unused_data)
            if decompressor.eof
            else _find_next_member(fileobj, start + 1, file_size)
        )
        if decompressor.eof or (buffer and end == file_size):
            yield True, buffer
        else:
            fileobj.seek(start)
            yield from (
                (False, fileobj.read(min(end - offset, _MAX_BUFFER_BYTES)))
                for offset in range(start, end, _MAX_BUFFER_BYTES)
            )
        start = end


def _find_next_member(fileobj: BinaryIO, start: int, file_size: int) -> int:
    """Return the offset of the next gzip member, or ``file_size`` if there is none.

    The magic bytes can also occur by chance, so each match is checked by trying to decompress it.
    """
    for offset in range(start, file_size, _READ_BYTES):
        fileobj.seek(offset)
        for match in re.finditer(
            GZIP_MAGIC, fileobj.read(_READ_BYTES + len(GZIP_MAGIC) - 1)
        ):
            fileobj.seek(offset + match.start())
            with suppress(zlib.error):
                if zlib.decompressobj(wbits=31).decompress(fileobj.read(_READ_BYTES)):
                    return offset + match.start()
    return file_size


class _ChainedStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        num_bytes = min(len(buffer), len(chunk))
        buffer[:num_bytes], self._rest = chunk[:num_bytes], chunk[num_bytes:]
        return num_bytes
