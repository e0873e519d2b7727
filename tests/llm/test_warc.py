"""Tests for writing, indexing and reading WARC archives. The pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.warc import decode_pages, index_warc, read_warc, write_warc
from tallyhouse.llm.warc_records import (
    ArchiveWriter,
    Extent,
    coalesce_extents,
    scan_archive,
)
from tests.llm.support import generate_text
from tests.support import values

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS content", "3 AS original")


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_page = generate_text(1, 400_000)
    rows = [
        (5, "http://example.org/five", "same"),
        (3, "http://example.org/ü\r\nWARC-Type: x", "same"),
        (None, None, "same"),
        (7, "u", None),
        (8, "u", ""),
        (0, "u", WARC_LIKE_PAYLOAD),
        (0, "u", WARC_LIKE_PAYLOAD),
        (1, "u", WARC_LIKE_PAYLOAD),
        (10, "u", long_page),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path / "with space"))
    records_df = read_warc(spark, str(tmp_path / "with space"))
    assert values(
        records_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (0, "u", "response", None, WARC_LIKE_PAYLOAD.encode()),
        (0, "u", "response", None, WARC_LIKE_PAYLOAD.encode()),
        (1, "u", "revisit", 0, WARC_LIKE_PAYLOAD.encode()),
        (3, rows[1][1], "response", None, b"same"),
        (5, rows[0][1], "revisit", 3, b"same"),
        (7, "u", "response", None, b""),
        (8, "u", "revisit", 7, b""),
        (10, "u", "response", None, long_page.encode()),
        (None, None, "revisit", 3, b"same"),
    ]


def test_index_points_to_valid_records_and_supports_selective_reads(spark, tmp_path):
    texts = [generate_text(n) for n in range(12)] + [generate_text(0), "tiny", "tiny"]
    rows = [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    index_df = write_warc(
        make_pages_df(spark, rows).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=10,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        archive_bytes=4000,
    )
    entries = {entry.page_id: entry for entry in index_df.collect()}
    assert len({entry.file for entry in entries.values()}) > 2
    assert [n for n, entry in entries.items() if entry.record_type == "revisit"] == [12]

    def read_record(entry):
        data = (tmp_path / "archives" / entry.file).read_bytes()
        return gzip.decompress(
            data[entry.offset : entry.offset + entry.length]
        ).decode()

    response = read_record(entries[0])
    revisit = read_record(entries[12])
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith(f"\r\n\r\n{texts[0]}\r\n\r\n") and texts[0] not in revisit
    assert "WARC-Date: 2024-05-06T00:00:00Z" in response
    assert f"WARC-Record-ID: {entries[12].payload_record}" in response
    assert f"WARC-Refers-To: {entries[0].payload_record}" in revisit

    with (tmp_path / "archives" / entries[1].file).open("r+b") as archive:
        archive.seek(entries[1].offset + 50)
        archive.write(b"damage")
    selected_df = read_warc(spark, str(tmp_path), "page_id IN (2, 12)")
    assert values(selected_df, "page_id", "payload") == [
        (2, texts[2].encode()),
        (12, texts[0].encode()),
    ]
    with pytest.raises(Exception, match="gzip|zlib"):
        read_warc(spark, str(tmp_path), "page_id = 1").collect()


def test_coalesces_nearby_extents_in_same_file():
    a, b, c, d = (Extent("one", offset, 10) for offset in (0, 10, 25, 100))
    other = Extent("two", 110, 10)
    assert coalesce_extents([other, d, c, a, b, a], 5, 1000) == [
        [a, b, c],
        [d],
        [other],
    ]
    assert coalesce_extents([a, b, c], 5, 20) == [[a, b], [c]]


def test_archive_writes_are_idempotent_across_task_retries(tmp_path):
    failed_writer, *retry_writers = (
        ArchiveWriter(tmp_path.as_uri(), "part") for _ in range(3)
    )
    for writer in (failed_writer, *retry_writers):
        writer.append(b"record")
    filenames = {writer.finish() for writer in retry_writers}
    assert [path.name for path in tmp_path.glob("*.warc.gz")] == list(filenames)


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_sample_pages_round_trip(spark, corpus_dir, corpus_pages):
    expected, original_ids = [], {}
    for page_id, page in sorted(corpus_pages.items()):
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        type_and_ref = (
            ("revisit", original_ids[page])
            if page in original_ids
            else ("response", None)
        )
        original_ids.setdefault(page, page_id)
        expected.append((page_id, len(page.encode()), digest, *type_and_ref))
    assert values(queries.archived_pages(spark, corpus_dir).drop("url")) == expected


def make_crawler_record(
    record_type, url, body=b"", digest_of=None, http="HTTP/1.1 200 OK"
):
    """Build a gzipped WARC 1.0 record as a crawler would write it."""
    block = f"{http}\r\n\r\n".encode() + body
    lines = ["WARC/1.0", f"WARC-Type: {record_type}", f"WARC-Target-URI: <{url}>"]
    if digest_of:
        digest = base64.b32encode(hashlib.sha1(digest_of).digest()).decode()
        lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    header = "\r\n".join([*lines, f"Content-Length:{len(block)}"]).encode()
    return gzip.compress(b"\r\n\r\n".join([header, block, b""]))


def test_indexes_existing_crawl_in_place(spark, tmp_path):
    long_page = generate_text(1, 50_000).encode()
    chunked_body = b"2\r\nin\r\n6;x\r\n parts\r\n0\r\n\r\n"
    chunked_headers = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked"
    files = {
        "one 100%.warc.gz": [
            make_crawler_record("request", "a", http="GET / HTTP/1.1"),
            make_crawler_record("response", "a", long_page, digest_of=long_page),
            make_crawler_record("response", "dns:a", http="20200101000000"),
            make_crawler_record(
                "response",
                "b",
                chunked_body,
                digest_of=chunked_body,
                http=chunked_headers,
            ),
            make_crawler_record(
                "response", "c", b"face\r\nvalue", http=chunked_headers
            ),
        ],
        "later/two.warc.gz": [
            make_crawler_record("revisit", "d", digest_of=long_page),
            make_crawler_record("revisit", "e", digest_of=b"never crawled"),
        ],
        "later/empty.warc.gz": [],
    }
    (tmp_path / "a crawl" / "later").mkdir(parents=True)
    for name, records in files.items():
        (tmp_path / "a crawl" / name).write_bytes(b"".join(records))
    index_dir = str(tmp_path / "indexed")
    index_df = index_warc(spark, str(tmp_path / "a crawl"), index_dir)
    assert values(index_df.where("url >= 'd'"), "payload_bytes") == [
        (0,),
        (len(long_page),),
    ]
    assert values(
        read_warc(spark, index_dir, "url != 'a'"), "url", "record_type", "payload"
    ) == [
        ("b", "response", b"in parts"),
        ("c", "response", b"face\r\nvalue"),
        ("d", "revisit", long_page),
        ("e", "revisit", None),
    ]


def test_decodes_crawled_pages_using_original_http_headers(spark, tmp_path):
    body = gzip.compress("<p>привет".encode("koi8-r"))
    http_headers = "HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Type: text/html; charset=KOI8-R"
    records = [
        make_crawler_record("response", "a", body, digest_of=body, http=http_headers),
        make_crawler_record("revisit", "b", digest_of=body),
        make_crawler_record("revisit", "c", digest_of=b"never crawled"),
        make_crawler_record("response", "d"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    index_warc(spark, str(tmp_path), str(tmp_path / "indexed"))
    records_df = read_warc(spark, str(tmp_path / "indexed"))
    expected = [("a", "<p>привет"), ("b", "<p>привет"), ("c", None), ("d", "")]
    assert values(decode_pages(records_df), "url", "html") == expected
    assert decode_pages(records_df.limit(0)).count() == 0


def test_scanned_index_matches_written_index(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", generate_text(n % 7, 900)) for n in range(40)
    ]
    written_df = write_warc(make_pages_df(spark, rows), str(tmp_path / "first")).drop(
        "payload_record"
    )
    scanned_df = index_warc(
        spark, str(tmp_path / "first" / "archives"), str(tmp_path / "again")
    )
    assert values(scanned_df.drop("payload_record")) == values(written_df)
    assert (
        index_warc(spark, str(tmp_path / "again"), str(tmp_path / "none")).count() == 0
    )


def test_scan_raises_on_truncated_file(tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_crawler_record("response", "a", b"text")[:-3]
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(scan_archive(tmp_path.as_uri(), "cut.warc.gz"))
