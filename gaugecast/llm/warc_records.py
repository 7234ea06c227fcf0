"""WARC 1.1 records as bytes, and the files that tasks read them from and write them to."""

import base64
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

END_OF_RECORD = b"\r\n\r\n"

_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """A record's head as it was written, its fields by lower-case name, and its block in pieces."""

    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]

    @property
    def url(self) -> str | None:
        """The target, without the angle brackets that some WARC 1.0 writers put around it."""
        url = self.fields.get("warc-target-uri")
        return url[1:-1] if url and url.startswith("<") and url.endswith(">") else url


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload, in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A whole record. Null fields are left out, and control characters are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            line = f"{name}: {value}"
            lines.append(line if line.isprintable() else _escape_controls(line))
    return "\r\n".join([*lines, "", ""]).encode() + block + END_OF_RECORD


def _escape_controls(line: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda found: quote(found[0]), line)


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream, of which no more than a buffer is ever held.

    Raises ValueError at anything that is not a record, and EOFError if a record is cut short.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        head = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            line = stream.readline(_MAX_HEADER_BYTES - len(head))
            if not line:
                raise EOFError("A record's head does not end")
            head += line
        fields = _parse_fields(head.decode(errors="replace"))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length")
        block = _read_exactly(stream, int(fields["content-length"]))
        yield Record(bytes(head), fields, block)
        for _ in block:
            pass


def _parse_fields(head: str) -> dict[str, str]:
    unfolded = re.sub(r"\n[ \t]+", " ", head.replace("\r\n", "\n"))
    entries = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in entries if colon}


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        piece = stream.read(min(length, _BUFFER_BYTES))
        if not piece:
            raise EOFError("A record's block is cut short")
        length -= len(piece)
        yield piece


def open_file(location: str) -> BinaryIO:
    """Open a file for reading at any offset."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Write a file under a hidden name, and give it its own only once it is whole.

    A task that is lost halfway thus leaves nothing that a reader would pick up.
    """
    file_system, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    draft = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    with file_system.open_output_stream(draft, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    # Hadoop and Arrow have different names for the same store.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
