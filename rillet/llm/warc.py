"""Record scanning for arbitrary byte ranges of a WARC file, tolerant of corruption.

A file is either uncompressed or stores each record in its own gzip member. Records are detected by
their magic bytes and accepted only if they can be read completely, so a scan can start at any
offset and resynchronize after corrupt data. Records are read in chunks and need not fit in memory.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"

MAX_HEADER_BYTES = 1 << 16
PIECE_BYTES = 1 << 14


class Record(NamedTuple):
    """A record's byte range in the file and its header fields, keyed by lowercase name."""

    offset: int
    length: int
    fields: dict[str, str]


class FileSplit:
    """Reads the records that begin in the byte range ``[start, start + length)`` of a file."""

    def __init__(
        self, file: pa.NativeFile, start: int, length: int, *, gzipped: bool
    ) -> None:
        self._file = file
        self._start = start
        self._length = length
        self._gzipped = gzipped
        self._size = file.size()
        self._data = file.read_at(length + len(WARC_MAGIC), start)

    def records(self) -> Iterator[Record]:
        magic = GZIP_MAGIC if self._gzipped else WARC_MAGIC
        parse = self._gzip_record if self._gzipped else self._plain_record
        pos = self._data.find(magic)
        while 0 <= pos < self._length:
            if record := parse(self._start + pos):
                yield record
            pos = self._data.find(magic, pos + (record.length if record else 1))

    def sha256(self, offset: int, length: int) -> bytes:
        """Return the SHA-256 digest of a raw byte range, which may extend past the split."""
        digest, end = hashlib.sha256(), offset + length
        for pos in range(offset, end, PIECE_BYTES):
            digest.update(self._read(pos, min(PIECE_BYTES, end - pos)))
        return digest.digest()

    def _read(self, offset: int, length: int) -> bytes:
        pos = offset - self._start
        if pos + length <= len(self._data):
            return self._data[pos : pos + length]
        return self._file.read_at(length, offset) if offset < self._size else b""

    def _plain_record(self, offset: int) -> Record | None:
        prefix = self._read(offset, MAX_HEADER_BYTES)
        fields = _parse_header_fields(prefix)
        content_length = fields.get("content-length", "")
        if not content_length.isdecimal() or len(content_length) > 18:
            return None
        end = (
            offset
            + prefix.index(HEADER_TERMINATOR)
            + len(HEADER_TERMINATOR)
            + int(content_length)
        )
        if self._read(end, len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
            return None
        return Record(offset, end + len(HEADER_TERMINATOR) - offset, fields)

    def _gzip_record(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        prefix, end = b"", offset
        while not decompressor.eof:
            if not (chunk := self._read(end, PIECE_BYTES)):
                return None
            try:
                prefix += decompressor.decompress(chunk)[
                    : MAX_HEADER_BYTES - len(prefix)
                ]
            except zlib.error:
                return None
            end += len(chunk) - len(decompressor.unused_data)
        fields = _parse_header_fields(prefix)
        return Record(offset, end - offset, fields) if fields else None


def _parse_header_fields(data: bytes) -> dict[str, str]:
    """Parse the WARC header at the start of ``data``. Return ``{}`` if missing or incomplete."""
    header, terminator, _ = data.partition(HEADER_TERMINATOR)
    if not terminator or not header.startswith(WARC_MAGIC):
        return {}
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in lines}
