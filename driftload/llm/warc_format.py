"""Serialize WARC 1.1 records as gzip members and find record boundaries from any file offset."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

# A gzip member starts with two magic bytes and the compression method ID (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 65_535
_INFLATE_BYTES = 1 << 13
_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file contains data that is not a valid WARC record in its own gzip member."""


@dataclass(frozen=True)
class Record:
    """A WARC record with lowercase header names. Its gzip member spans the byte range ``[offset, end)``."""

    offset: int
    end: int
    headers: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The message body if the block is an HTTP message, otherwise the whole block."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def gzip_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize one record as a gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join((header_bytes, _BLANK_LINE, block, _BLANK_LINE)),
        compression_level,
        _GZIP_WBITS,
    )


class ArchiveFile:
    """Splittable WARC reader. Non-overlapping byte ranges that cover the file yield each record exactly once."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records whose gzip member starts in ``[start, stop)``, even if they extend past ``stop``."""
        offset = next(
            (
                pos
                for pos in self._magic(start, stop)
                if pos == 0 or self._is_boundary(pos)
            ),
            None,
        )
        if start == 0 and offset != 0 and self._size:
            raise CorruptArchiveError(f"{self._name} does not start with a gzip member")
        if offset is None:
            return
        while offset < min(stop, self._size):
            if not (record := self._record_at(offset)):
                raise CorruptArchiveError(
                    f"{self._name} has no valid record at byte {offset}"
                )
            yield record
            offset = record.end
        # The next split would silently skip the record at this offset if corrupt data follows it.
        if not self._is_boundary(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _is_boundary(self, offset: int) -> bool:
        """Check whether consecutive valid records from ``offset`` reach EOF or span more than a stored deflate block.

        One valid record is not enough, because a payload may itself be an archive that deflate stored verbatim.
        """
        scan_end = min(offset + _MAX_STORED_BYTES + 1, self._size)
        while offset < scan_end:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _magic(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            index = -1
            while (index := chunk.find(GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at ``offset``.

        Return ``None`` unless it decompresses, has a valid checksum and contains exactly one complete record.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(chunk)
        header_bytes, _, rest = bytes(content).partition(_BLANK_LINE)
        headers = _parse_headers(header_bytes)
        block = rest.removesuffix(_BLANK_LINE)
        length = headers.get("content-length", "")
        if not (
            length.isdecimal() and int(length) == len(block) and "warc-type" in headers
        ):
            return None
        return Record(offset, position - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        stop = min(offset + num_bytes, self._size)
        if offset >= stop:
            return b""
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the version line, unfolding continuation lines that start with whitespace."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
