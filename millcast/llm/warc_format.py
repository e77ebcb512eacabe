"""Encode WARC 1.1 records as gzip members, and locate them from any byte offset in a file (ISO 28500, annex D)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
# Deflate copies incompressible input verbatim into stored blocks of at most this size.
_MAX_STORED_BLOCK_BYTES = 65_535
_INFLATE_BYTES, _SCAN_BYTES = 1 << 13, 1 << 16


class WarcRecord(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[str | None, bytes]:
        """Return the HTTP headers (None if the block is not an HTTP message) and the raw payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        headers, *payload = re.split(rb"\r?\n\r?\n", self.block, maxsplit=1)
        return headers.decode("latin-1"), b"".join(payload)


class GzipMember(NamedTuple):
    """A gzip member spanning bytes ``[offset, end)``. It usually contains one record, but may contain several."""

    offset: int
    end: int
    records: list[WarcRecord]


def encode_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, _GZIP_WBITS
    )


def _parse_records(content: bytes) -> Iterator[WarcRecord]:
    """Parse WARC records, raising ValueError if the content is malformed or truncated."""
    position = 0
    while position < len(content):
        header_end = content.index(_HEADER_TERMINATOR, position)
        unfolded_header = re.sub(rb"\r\n[ \t]+", b" ", content[position:header_end])
        version, *lines = unfolded_header.decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, value in (line.split(":", 1) for line in lines)
        }
        length = fields.get("content-length", "")
        if not (
            re.fullmatch(r"WARC/\d+\.\d+", version)
            and length.isdigit()
            and "warc-type" in fields
        ):
            raise ValueError("not a WARC header")
        start = header_end + len(_HEADER_TERMINATOR)
        end = start + int(length)
        if not content.startswith(_HEADER_TERMINATOR, end):
            raise ValueError("the block doesn't have its stated length")
        yield WarcRecord(fields, content[start:end])
        position = end + len(_HEADER_TERMINATOR)


class WarcReader:
    """Reads any byte range of a compressed WARC file of ``size`` bytes without reading the preceding data."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream, self._size = stream, size

    def members(
        self, start: int, stop: int, skip_damaged: bool = False
    ) -> Iterator[GzipMember]:
        """Yield the members that start in ``[start, stop)``. Ranges that partition the file yield each member once.

        Corrupt data raises ValueError unless ``skip_damaged`` is set. Members shortly before corrupt data cannot be
        distinguished from members embedded in a payload, so they are read by the range that reaches them sequentially.
        """
        offset = self._next_boundary(start, stop) if start else 0
        limit = self._next_boundary(stop, self._size) if offset < stop else offset
        while offset < limit:
            if member := self._member_at(offset):
                yield member
                offset = member.end
            elif skip_damaged:
                offset = next(self._candidates(offset + 1, limit), limit)
            else:
                raise ValueError(f"no valid WARC member at byte {offset}")

    def _next_boundary(self, start: int, stop: int) -> int:
        """Return the first verified member boundary in the range, or ``stop`` if there is none."""
        return next(filter(self._is_boundary, self._candidates(start, stop)), stop)

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for window_start in range(start, stop, _SCAN_BYTES):
            self._stream.seek(window_start)
            window = self._stream.read(
                min(_SCAN_BYTES, stop - window_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                window_start + match.start()
                for match in re.finditer(_GZIP_MAGIC, window)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Return whether consecutive valid members run from ``offset`` to EOF or for more than one stored block.

        A WARC file embedded in a payload can appear verbatim in the enclosing member, including its valid headers,
        but only for the length of one stored block.
        """
        position = offset
        while position < self._size and position - offset <= _MAX_STORED_BLOCK_BYTES:
            if not (member := self._member_at(position)):
                return False
            position = member.end
        return True

    def _member_at(self, offset: int) -> GzipMember | None:
        """Return the member at ``offset`` if it decompresses to complete records with a valid checksum, else None."""
        self._stream.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        try:
            while not decompressor.eof and (chunk := self._stream.read(_INFLATE_BYTES)):
                content += decompressor.decompress(chunk)
                if not b"WARC/".startswith(content[:5]):
                    return None
            records = list(_parse_records(bytes(content))) if decompressor.eof else []
        except (zlib.error, ValueError):
            return None
        return (
            GzipMember(
                offset, self._stream.tell() - len(decompressor.unused_data), records
            )
            if records
            else None
        )
