"""Read and write web archives as a table of payload chunks.

A record's payload is stored as one row per chunk, keyed by ``record_id`` and ``chunk_no``. Tasks stream those rows
to and from gzip-compressed WARC 1.1 files, so a record may be far larger than a task's memory.
"""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martsmith.llm.warc_streams import create_archive, read_file, write_record
from martsmith.operators.joins import lookup
from martsmith.sources.folders import materialize

CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1024
_CHUNK_TYPE = pa.struct(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
    }
)
# The WARC revisit profile for identical payloads, and the Base32 alphabet used to encode digests.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32_ALPHABET = ascii_uppercase + "234567"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Files roll over once they reach ``file_bytes``.
    """

    min_revisit_bytes: int = 1000
    chunk_bytes: int = CHUNK_BYTES
    file_bytes: int = 256 << 20
    gzip_level: int = 1


def _write_files(
    folder: str, archiving: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write rows presorted by record and chunk, header first, and yield a manifest row per completed file."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(
                batch[name].to_pylist()
                for name in ("record_id", "chunk_no", "stored_bytes")
            ),
            batch["chunk"],
        )
    )
    unique_rows = (
        next(duplicates) for _, duplicates in itertools.groupby(rows, itemgetter(0, 1))
    )
    records = (
        (next(parts), parts)
        for _, parts in itertools.groupby(unique_rows, itemgetter(0))
    )
    records_with_header = (
        (size, header, parts)
        for (_, chunk_no, size, header), parts in records
        if chunk_no < 0
    )
    for first in records_with_header:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with create_archive(path) as archive:
            for count, (size, header, parts) in enumerate(
                itertools.chain([first], records_with_header), 1
            ):
                chunks = (part[-1].as_buffer() for part in parts) if size else ()
                write_record(
                    archive, header.as_py(), chunks, size, archiving.gzip_level
                )
                if (bytes_written := archive.tell()) >= archiving.file_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "n_records": [count], "n_bytes": [bytes_written]}
        )


def write_archives(
    headers: DataFrame,
    chunks: DataFrame,
    folder: str,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write records to a new directory and return its manifest: ``path``, ``n_records`` and ``n_bytes`` per file.

    ``headers`` has ``record_id``, ``head`` (the header bytes preceding the payload) and ``stored_bytes`` (the
    payload size, or 0 to omit it). ``chunks`` has ``record_id``, ``chunk_no`` and ``chunk``. Rows are deduplicated,
    and chunks without a header are skipped.

    Each task attempt writes its own files, and Spark commits the file list as the table ``<folder>/manifest``.
    Orphaned files from a lost executor are therefore never listed; always read the archives through the manifest.
    """
    parts = headers.selectExpr(
        "record_id", "-1 AS chunk_no", "head AS chunk", "stored_bytes"
    ).unionByName(
        chunks.select("record_id", "chunk_no", "chunk"), allowMissingColumns=True
    )
    ordered = parts.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    manifest = ordered.mapInArrow(
        partial(_write_files, folder, archiving),
        "path string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return headers.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/manifest"
    )


def _read_files(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for chunk in read_file(path, chunk_bytes):
            buffer.append(chunk)
            buffered_bytes += len(chunk.chunk) + _BYTES_PER_ROW
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, _CHUNK_TYPE))
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _CHUNK_TYPE))


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzip-compressed WARC files in the ``path`` column, from any writer, into a chunk table.

    Each row has ``record_id``, a zero-based ``chunk_no``, ``is_last``, the ``chunk``, the payload's ``bytes_so_far``
    and hexadecimal SHA-1 ``digest_so_far``, the record's ``headers`` keyed by lowercase name, and the ``http_head``
    that preceded the payload. A truncated record or digest mismatch fails the job with an error naming the file.
    """
    paths = files.select("path").dropna().distinct()
    partitioned = paths.repartitionByRange(max(1, paths.count()), "path")
    return partitioned.mapInArrow(
        partial(_read_files, chunk_bytes), from_arrow_type(_CHUNK_TYPE)
    )


def _hex_to_base32(digest: str) -> Column:
    """Convert a hexadecimal SHA-1 to Base32, encoding every ten hex digits as eight characters."""
    groups = (
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups), "0123456789" + ascii_uppercase[:22], _BASE32_ALPHABET
    )


def _build_page_headers(
    metadata: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    dedup_candidates = metadata.where(F.col("size") >= min_revisit_bytes)
    originals = dedup_candidates.groupBy("digest").agg(
        F.expr("max(struct(page_id, record_id)).record_id AS original")
    )
    refers_to = F.nullif("original", "record_id")
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    stored_bytes = F.when(refers_to.isNull(), F.col("size")).otherwise(0)
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            F.nullif(escaped_url, F.lit("")), F.lit("about:blank")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("digest")),
        "WARC-Profile": F.when(refers_to.isNotNull(), _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.concat(F.lit("<"), refers_to, F.lit(">")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + stored_bytes,
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header
    ).cast("binary")
    resolved = lookup(metadata, originals, "digest")
    return resolved.select(
        "record_id", header.alias("head"), stored_bytes.alias("stored_bytes")
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) with ``write_archives`` and return the manifest.

    The payload is the UTF-8 encoded HTML, of any length, or empty if null. Identical payloads that meet the size
    threshold are deduplicated: the page with the highest id becomes the response record and the others become
    revisit records. Null ids sort lowest. A null or empty URL is written as ``about:blank``, and line breaks in URLs
    are percent-encoded. Rows identical in all three columns produce one record. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records = (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        .withColumns(
            {"digest": F.sha1("payload"), "size": F.length("payload").cast("long")}
        )
        .withColumn("record_id", record_id)
    )
    step = archiving.chunk_bytes
    exploded = records.selectExpr(
        "*", f"explode(sequence(0, int(greatest(size - 1, 0) div {step}))) AS chunk_no"
    )
    chunks = exploded.selectExpr(
        "record_id",
        "chunk_no",
        f"substring(payload, chunk_no * {step} + 1, {step}) AS chunk",
    )
    headers = _build_page_headers(
        materialize(records.drop("payload")), captured_at, archiving.min_revisit_bytes
    )
    return write_archives(headers, chunks, folder, archiving)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, resolving each revisit to the response that stores its payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the response's
    page id), ``url`` and ``record_id``. Size and digest are null for a revisit whose response isn't in the table.
    """
    records = materialize(
        chunks.where("is_last").selectExpr(
            "struct(try_cast(headers['page-id'] AS long) AS page_id, bytes_so_far, digest_so_far) AS own",
            "headers['warc-type'] AS record_type",
            "headers['warc-target-uri'] AS url",
            "record_id",
            "btrim(headers['warc-refers-to'], '<>') AS original_id",
        )
    )
    originals = records.selectExpr("record_id AS original_id", "own AS original")
    payload_source = "if(record_type = 'revisit', original, own)"
    return lookup(records, originals, "original_id").selectExpr(
        "own.page_id",
        f"{payload_source}.bytes_so_far AS payload_bytes",
        f"{payload_source}.digest_so_far AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
        "record_id",
    )
