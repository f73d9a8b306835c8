import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from martsmith.llm.queries import archived_pages
from martsmith.llm.warc import (
    ArchiveConfig,
    archive_pages,
    build_page_index,
    read_archives,
)
from martsmith.llm.warc_streams import (
    CorruptArchiveError,
    create_archive,
    open_archive,
    read_chunks,
    write_record,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def make_warc_record(block, extra_headers=b""):
    return (
        b"WARC/1.0\r\nwarc-record-id: <urn:x>\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (extra_headers, len(block), block)
    )


def test_archived_pages_match_sql(spark, data_dir):
    assert_matches_sql(archived_pages(spark, data_dir), "archived_pages", data_dir)


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    [file] = archive_pages(
        create_df(spark, PAGES_SCHEMA, [(7, "http://a.example/\r\nX: y", "é")]),
        str(tmp_path),
        NOON,
    ).collect()
    header, block = gzip.decompress(Path(file.path).read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and fields.pop("WARC-Record-ID").startswith(
        "<urn:uuid:"
    )
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2025-03-01T12:00:00Z",
        "WARC-Target-URI": "http://a.example/%0D%0AX: y",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(sha1("é"))).decode(),
        "Page-ID": "7",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) - 4),
    }
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "Content-Length: 2\r\n\r\né\r\n\r\n".encode()
    )


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisit_records(
    spark, tmp_path
):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, "u", large),
        (9, None, large),
        (9, None, large),
        (None, "", large),
        (3, "u", small),
        (4, "u", small),
    ]
    pages_df = create_df(
        spark,
        f"{PAGES_SCHEMA}, digest int",
        [(*row, 0) for row in [*rows, (5, "u", None), (6, "u", "")]],
    )
    chunks_df = read_archives(
        archive_pages(pages_df, f"file://{tmp_path}/a folder", NOON)
    )
    assert collect_sorted_rows(
        build_page_index(chunks_df).drop("url", "record_id")
    ) == [
        *[(page_id, 1000, sha1(large), "revisit", 9) for page_id in (None, 1)],
        *[(page_id, 999, sha1(small), "response", None) for page_id in (3, 4)],
        *[(page_id, 0, sha1(""), "response", None) for page_id in (5, 6)],
        (9, 1000, sha1(large), "response", None),
    ]
    assert sum(len(row.chunk) for row in chunks_df.collect()) == 1000 + 2 * 999


def test_reads_chunked_payloads_with_running_digests_from_multiple_files(
    spark, tmp_path
):
    payloads = {1: "😀\r\n\r\nWARC/1.1\r\n" * 20_000, 2: "x" * 8192, 3: "short"}
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", html) for page_id, html in payloads.items()],
    )
    manifest_df = archive_pages(
        pages_df, str(tmp_path), NOON, ArchiveConfig(chunk_bytes=1001, file_bytes=1)
    )
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"cut short")
    chunks = sorted(read_archives(manifest_df, chunk_bytes=4096).collect())
    assert collect_sorted_rows(manifest_df, "n_records") == [(1,)] * 3
    for page_id, html in payloads.items():
        page_chunks, payload = [
            row for row in chunks if row.headers["page-id"] == str(page_id)
        ], html.encode()
        assert [row.chunk for row in page_chunks] == [
            payload[start : start + 4096] for start in range(0, len(payload), 4096)
        ]
        assert all(
            row.digest_so_far == hashlib.sha1(payload[: row.bytes_so_far]).hexdigest()
            for row in page_chunks
        )
        assert [row.chunk_no for row in page_chunks if row.is_last] == [
            len(page_chunks) - 1
        ]


def test_empty_input_produces_no_files(spark, tmp_path):
    manifest_df = archive_pages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)
    assert (
        manifest_df.collect()
        == build_page_index(read_archives(manifest_df)).collect()
        == []
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    path = f"{tmp_path}/huge.warc.gz"
    size = 200 << 20
    chunk = bytes(1 << 20)
    header = b"WARC/1.1\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: %d\r\n\r\n" % size
    tracemalloc.start()
    with create_archive(path) as archive:
        write_record(archive, header, [chunk] * 200, size, 1)
    with open_archive(path) as archive:
        cumulative_sizes = [
            part.bytes_so_far for part in read_chunks(archive, len(chunk))
        ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cumulative_sizes[-1] == size and peak_bytes < 10 << 20


def test_reads_records_from_other_warc_writers():
    archive = make_warc_record(
        b"software: x\r\n\r\nmore", b"WARC-Type: warcinfo\r\nNote: folded\r\n\tline\r\n"
    ) + make_warc_record(b"")
    info, empty = read_chunks(io.BytesIO(archive), 100)
    assert (info.chunk, info.headers["note"]) == (
        b"software: x\r\n\r\nmore",
        "folded line",
    )
    assert (empty.record_id, empty.chunk, empty.is_last) == ("urn:x", b"", True)


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "archive",
    [
        b"not an archive",
        make_warc_record(b"body")[:-6],
        make_warc_record(b"body").replace(b"Length: 4", b"Length: 3"),
        make_warc_record(b"body", b"WARC-Payload-Digest: sha1:%b\r\n" % (b"A" * 32)),
    ],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(archive), 3))


def test_truncated_archive_error_includes_file_path(spark, tmp_path):
    # This archive is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"body"))[:-20]
    )
    with pytest.raises(PythonException, match="The archive is .*cut.warc.gz"):
        read_archives(
            create_df(spark, "path string", [(f"{tmp_path}/cut.warc.gz",)])
        ).collect()


def test_write_fails_on_missing_chunk():
    with pytest.raises(CorruptArchiveError):
        write_record(io.BytesIO(), b"head", [b"abc"], 4, 1)
