"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"

# Each record is a separate gzip member so that readers can seek to it.
_GZIP_FORMAT = 31
_COMPRESSION_LEVEL = 1


class WarcError(ValueError):
    """Raised for a corrupt archive, which is rejected rather than partially read."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block.

    The values of a repeated field are joined by a comma and a space.
    """

    fields: dict[str, str]
    block: bytes


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``Name: value`` lines, skipping ``None`` values."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    ).encode()


def parse_fields(data: bytes) -> dict[str, str]:
    """Parse ``Name: value`` lines. A line with leading whitespace continues the previous field."""
    fields: dict[str, str] = {}
    name = None
    for line in data.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def compress_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    header = format_fields([*fields, ("Content-Length", len(block))])
    record = b"".join([b"WARC/1.1", LINE_END, header, LINE_END, block, 2 * LINE_END])
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records one at a time from an uncompressed stream."""
    while version := stream.readline(1024):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError(f"a record begins with {version[:40]!r}")
        header_lines = []
        while (line := stream.readline()) not in (LINE_END, b"\n", b""):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("a record has no length")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise WarcError("the last record is cut short")
        yield Record(fields, block)


def split_http(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message into its start line, headers and raw, undecoded body."""
    head, separator, body = message.partition(2 * LINE_END)
    if not separator or b"\n\n" in head:
        head, _, body = message.partition(b"\n\n")
    start_line, _, headers = head.partition(b"\n")
    return start_line.decode(errors="replace").strip(), parse_fields(headers), body
