"""Stream a WARC file (ISO 28500) as payload chunks, without loading whole records into memory."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated or does not match its header."""


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative payload size and SHA-1 up to the end of the chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    chunk: bytes
    bytes_so_far: int
    digest_so_far: str
    headers: dict[str, str]
    http_head: bytes


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:(//)?", "", path)))


def create_archive(path: str) -> BinaryIO:
    """Open a new file for writing on any file system supported by Arrow."""
    file_system, resolved_path = _resolve_filesystem(path)
    file_system.create_dir(resolved_path.rpartition("/")[0])
    return file_system.open_output_stream(
        resolved_path, compression=None, buffer_size=1 << 20
    )


def open_archive(path: str) -> BinaryIO:
    """Open a file for reading, decompressing it transparently if its name ends in ``.gz``."""
    file_system, resolved_path = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_stream(resolved_path), 1 << 20)


def write_record(
    archive: BinaryIO,
    header: bytes,
    chunks: Iterable[bytes],
    size: int,
    compression_level: int,
) -> None:
    """Write a record as a separate gzip member, so that readers can seek to any record."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(header))
    for chunk in chunks:
        archive.write(compressor.compress(chunk))
        size -= len(chunk)
    if size:
        raise CorruptArchiveError(
            f"The chunks don't add up to the payload's size in {header[:200]!r}"
        )
    archive.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def _read_header_block(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := archive.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_headers(archive: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers with lowercase names, or None at the end of the file."""
    while (version := archive.readline(16)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    unfolded = re.sub(
        r"\r?\n[ \t]+",
        " ",
        _read_header_block(archive, _MAX_HEADER_BYTES).decode(errors="replace"),
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    headers = {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
    has_length = headers.get("content-length", "").isdecimal()
    if not (
        version.startswith(b"WARC/") and "warc-record-id" in headers and has_length
    ):
        raise CorruptArchiveError(
            f"Expected a record with an id and a length, and found {version!r}"
        )
    return headers


def _check_digest(headers: dict[str, str], digest: bytes) -> None:
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    is_partial = (
        headers.get("warc-type") == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    encoded_digests = base64.b32encode(digest).decode(), digest.hex().upper()
    if (
        algorithm == "SHA1"
        and not is_partial
        and expected_digest not in encoded_digests
    ):
        raise CorruptArchiveError(
            f"The payload of {headers['warc-record-id']} doesn't match its digest"
        )


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of all records in order. An empty payload yields one empty chunk."""
    while headers := _read_headers(archive):
        record_id = headers["warc-record-id"].strip("<>")
        content_length = int(headers["content-length"])
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        http_head = (
            _read_header_block(archive, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        size = content_length - len(http_head)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(size, start + chunk_bytes)
            chunk = archive.read(end - start)
            digest.update(chunk)
            if len(chunk) < end - start or (
                end == size and archive.read(len(_END_OF_RECORD)) != _END_OF_RECORD
            ):
                raise CorruptArchiveError(
                    f"The record {record_id} doesn't have its stated length"
                )
            if end == size:
                _check_digest(headers, digest.digest())
            yield Chunk(
                record_id,
                chunk_no,
                end == size,
                chunk,
                end,
                digest.hexdigest(),
                headers,
                http_head,
            )


def read_file(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of the file at ``path``, adding the path to any read error."""
    try:
        with open_archive(path) as archive:
            yield from read_chunks(archive, chunk_bytes)
    except (CorruptArchiveError, OSError) as error:
        error.add_note(f"The archive is {path}")
        raise
