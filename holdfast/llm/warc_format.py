"""WARC record serialisation, parsing and file I/O helpers for use on executors."""

import base64
import io
import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when the next WARC record in a stream is invalid or truncated."""


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header with its terminating blank line, omitting ``None`` fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lower-cased field name."""
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def split_header(message: bytes) -> tuple[bytes, bytes]:
    """Split a message into header and body at the first blank line."""
    header, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    return header, b"".join(body)


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, or return empty bytes at the end of the stream."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        if line.strip():
            header += line
            if not header.startswith(b"WARC/"):
                raise MalformedRecordError("a record does not start with its version")
        elif header:
            return bytes(header + line)
    if header:
        raise MalformedRecordError("a header is cut off or too long")
    return b""


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks."""
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise MalformedRecordError("a record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise MalformedRecordError("a record's content is cut off")
        remaining -= len(chunk)
        yield chunk


def open_file(location: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path), _CHUNK_BYTES)


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", location))
