"""Serialize and parse WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_READ = 1 << 20


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length and omitting headers set to `None`."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    return (
        "\r\n".join(("WARC/1.1", *lines)).encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(headers, block)` for each record in a plain or gzipped archive, with header names lowercased.

    Raises `ValueError` or a gzip error when iteration reaches corrupt data.
    """
    stream: BinaryIO = (
        gzip.open(BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else BytesIO(archive)
    )
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with a WARC version.")
        headers: dict[str, str] = {}
        name = ""
        while (header_line := stream.readline().decode(errors="replace")).strip():
            if header_line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {header_line.strip()}".strip()
            else:
                name, _, value = header_line.partition(":")
                headers[name := name.lower()] = value.strip()
        yield headers, _read_block(stream, int(headers.get("content-length", "")))


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("A record does not have the length that it states.")
    return b"".join(chunks)
