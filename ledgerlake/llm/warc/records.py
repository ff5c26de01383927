"""Parse and serialise WARC records, and access archive files from executors."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 1024 * 1024
CHUNK_BYTES = 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


@dataclass(frozen=True)
class Header:
    """A record header's ``raw`` bytes and its parsed ``fields``, keyed by lowercase name."""

    raw: bytes
    fields: Mapping[str, str]

    @property
    def block_length(self) -> int:
        """The length in bytes of the content block that follows the header."""
        return int(self.fields["content-length"])


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a complete WARC record, adding its ``Content-Length`` field."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next header, skipping leading blank lines. Return None at the end of the stream."""
    raw = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(raw)):
        is_blank = line in (b"\r\n", b"\n")
        if not raw and not is_blank and not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        if raw or not is_blank:
            raw += line
        if raw and is_blank:
            return _parse_header(bytes(raw))
    if raw:
        raise CorruptArchiveError("a header does not end")
    return None


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield a record's content block in chunks. It is delimited by ``Content-Length``, so it may contain any bytes."""
    remaining = header.block_length
    while remaining:
        chunk = stream.read(min(remaining, CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError(f"a record lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(uri: str) -> pa.NativeFile:
    """Open a seekable input file on any file system that Arrow supports."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so failed or retried tasks never expose a partial file."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as sink:
        yield sink
    file_system.move(temp_path, path)


def _parse_header(raw: bytes) -> Header:
    lines = re.sub(r"\r?\n[ \t]+", " ", raw.decode(errors="replace")).split("\n")[1:]
    field_parts = (line.partition(":") for line in lines if ":" in line)
    fields = {name.strip().lower(): value.strip() for name, _, value in field_parts}
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no valid Content-Length")
    return Header(raw, fields)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))
