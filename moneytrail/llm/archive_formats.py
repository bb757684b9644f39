"""Record-level reading and writing helpers for ARC (versions 1 and 2) and WARC 1.1 files."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Record header fields, keyed by the ARC version declared in the file's first record.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_END_OF_HEADERS = re.compile(rb"\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when the next record in an archive cannot be located or is truncated."""


# Exceptions caused by corrupt content. Storage errors are excluded so that they fail the task.
CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


class ArcRecord(NamedTuple):
    """A parsed ARC record, with its date in WARC format."""

    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, including version blocks. Supports concatenated files."""
    fields = None
    for line in _non_blank_lines(stream):
        block = _read_block(stream, line.rpartition(b" ")[2])
        if line.startswith(b"filedesc://"):
            fields = ARC_FIELDS.get(block.partition(b" ")[0])
        if fields is None:
            raise CorruptArchiveError("no ARC version block of version 1 or 2")
        # Split from the right because old crawlers left unescaped spaces in URLs.
        values = line.decode(errors="replace").rsplit(" ", len(fields) - 1)
        if len(values) != len(fields):
            raise CorruptArchiveError(
                f"a header line has {len(values)} fields instead of {len(fields)}"
            )
        header = dict(zip(fields, values))
        url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), header["url"])
        yield ArcRecord(
            url,
            header["ip"],
            _to_warc_date(header["date"]),
            header["content_type"],
            block,
        )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(header, block)`` for each record of a WARC file, with lowercased header names."""
    for line in _non_blank_lines(stream):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with a WARC version")
        header = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            header[name.lower()] = value.strip()
        yield header, _read_block(stream, header.get("content-length", "").encode())


def build_warc_record(header: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding its content length and block digest. Empty fields are omitted."""
    fields = {
        **header,
        "WARC-Block-Digest": warc_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into (status line and headers, payload). A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def warc_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if its name ends in ``.gz``."""
    filesystem, path = FileSystem.from_uri(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        yield gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream


@contextmanager
def create_archive(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks publish no partial file."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _non_blank_lines(stream: BinaryIO) -> Iterator[bytes]:
    return filter(None, map(bytes.strip, iter(stream.readline, b"")))


def _read_block(stream: BinaryIO, declared_length: bytes) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more memory than the file's size."""
    if not declared_length.isdigit() or len(declared_length) > 18:
        raise CorruptArchiveError("a record declares no length")
    chunks, remaining = [], int(declared_length)
    while remaining:
        chunks.append(stream.read(min(remaining, 1 << 20)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"a record ends {remaining} bytes before its declared length"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _to_warc_date(arc_date: str) -> str:
    """Convert a 14-digit UTC ARC date to WARC format. Some crawlers wrote fewer or more digits."""
    padded = arc_date.ljust(14, "0")
    try:
        timestamp = datetime(
            int(padded[:4]),
            *[int(padded[start : start + 2]) for start in range(4, 14, 2)],
        )
    except ValueError:
        return UNKNOWN_DATE
    return f"{timestamp.isoformat()}Z"
