"""Encode and parse WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed, or a record does not match its header."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, content block, and compressed byte range in the file."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    record = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream, holding only one in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        compressed_size = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_READ_BYTES)):
                raise CorruptArchiveError(f"the record at byte {offset} is cut short")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {offset} cannot be decompressed"
                ) from error
            pending = decompressor.unused_data
            compressed_size += len(chunk) - len(pending)
        record = b"".join(parts)
        fields, body = split_header(record)
        if not record.startswith(b"WARC/") or fields.get("content-length") != str(
            len(body) - len(_BLANK_LINE)
        ):
            raise CorruptArchiveError(
                f"the gzip member at byte {offset} is not one WARC record"
            )
        yield Record(fields, body[: -len(_BLANK_LINE)], offset, compressed_size)
        offset += compressed_size
