"""Low-level WARC record serialization and file I/O, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyarrow import fs

_VERSION = "WARC/1.1"
_READABLE_VERSIONS = ("WARC/1.0", _VERSION)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_SCAN_BYTES = 16 << 10
_BASE32_SHA1 = re.compile("sha1:([A-Z2-7]{32})")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]++)[^\r\n]*+\r\n")


class Extent(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        """The offset of the first byte after the record."""
        return self.offset + self.length


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize and gzip a record, adding `Content-Length` to the given header fields."""
    lines = [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into header fields and content block. Raise if it is corrupt."""
    return _parse(gzip.decompress(gzip_member))


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        version not in _READABLE_VERSIONS
        or rest[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("The byte range does not hold exactly one WARC record")
    return fields, rest[: -len(_BLANK_LINE)]


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header for an HTML payload of the given size."""
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{header}Content-Length: {payload_bytes}".encode() + _BLANK_LINE


def extract_http_header(block: bytes) -> bytes:
    """Return the HTTP status line and header fields from the start of a content block."""
    return block.partition(_BLANK_LINE)[0]


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body of a content block, decoding chunked transfer encoding if present."""
    header, _, body = block.partition(_BLANK_LINE)
    if not _CHUNKED.search(header):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        offset = min(size_line.end() + size + len(b"\r\n"), len(body))
    # Some crawlers store the de-chunked body but keep the Transfer-Encoding header.
    return body


def has_digest_mismatch(fields: Mapping[str, str], block: bytes, digest: str) -> bool:
    """Return whether a declared SHA-1 matches neither the payload `digest` nor the raw body."""
    declared = _BASE32_SHA1.fullmatch(fields.get("WARC-Payload-Digest", ""))
    if not declared or declared[1] == digest:
        return False
    return declared[1] != sha1_base32(block.partition(_BLANK_LINE)[2])


class ArchiveWriter:
    """Writes one archive to a temporary `.open` file, then renames it using its content hash.

    This makes task retries idempotent: a retry writes the same file and never alters an indexed
    one.
    """

    def __init__(self, folder_uri: str, prefix: str):
        self._store, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._store.create_dir(self._folder)
        self._prefix = prefix
        self._draft = f"{self._folder}/{prefix}-{uuid.uuid4().hex}.open"
        self._stream = self._store.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, record: bytes) -> int:
        """Append a record and return its offset."""
        self._stream.write(record)
        self._digest.update(record)
        self.size += len(record)
        return self.size - len(record)

    def finish(self) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        file_name = f"{self._prefix}-{self._digest.hexdigest()[:24]}.warc.gz"
        self._store.move(self._draft, f"{self._folder}/{file_name}")
        return file_name


def scan_archive(
    folder_uri: str, file_name: str
) -> Iterator[tuple[Extent, dict[str, str], bytes]]:
    """Yield each record's extent, header fields and block, streaming one record at a time."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    with filesystem.open_input_stream(
        f"{folder}/{file_name}", None, buffer_size=8 << 20
    ) as stream:
        offset, data = 0, b""
        while data := data or stream.read(_SCAN_BYTES):
            decompressor, parts, length = zlib.decompressobj(16 + zlib.MAX_WBITS), [], 0
            while not decompressor.eof:
                if not (data := data or stream.read(_SCAN_BYTES)):
                    raise ValueError(
                        f"{file_name} ends inside the record at byte {offset}"
                    )
                parts.append(decompressor.decompress(data))
                length += len(data) - len(decompressor.unused_data)
                data = decompressor.unused_data
            yield Extent(file_name, offset, length), *_parse(b"".join(parts))
            offset += length


def coalesce_extents(
    extents: Iterable[Extent], max_gap: int, max_read_bytes: int
) -> list[list[Extent]]:
    """Deduplicate and sort extents, then group nearby ones that a single read can cover."""
    groups: list[list[Extent]] = []
    for extent in sorted(set(extents)):
        if (
            groups
            and extent.file == groups[-1][0].file
            and extent.offset - groups[-1][-1].end <= max_gap
            and extent.end - groups[-1][0].offset <= max_read_bytes
        ):
            groups[-1].append(extent)
        else:
            groups.append([extent])
    return groups


def read_extents(
    folder_uri: str, extent_groups: list[list[Extent]]
) -> Iterator[tuple[Extent, bytes]]:
    """Yield each extent and its bytes, using one range read per group from `coalesce_extents`."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    for file_name, file_groups in groupby(
        extent_groups, key=lambda group: group[0].file
    ):
        with filesystem.open_input_file(f"{folder}/{file_name}") as archive:
            for group in file_groups:
                start = group[0].offset
                data = archive.read_at(group[-1].end - start, start)
                for extent in group:
                    yield extent, data[extent.offset - start : extent.end - start]
