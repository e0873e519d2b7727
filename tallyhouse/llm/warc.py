"""Read and write WARC archives through a Parquet index.

Writing produces compressed WARC files and a Parquet index with the file, offset, length, URL and
digest of every record. Existing crawler output can be indexed the same way in a single scan. Reads
filter the index first, then sort the selected byte ranges, coalesce nearby ones, and fetch only
those ranges.

The index is committed last and lists only finished files, so partial output from a failed task is
never read. The folder must be on shared storage that Arrow can open: a mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, count
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import CHUNK_BYTES, chunk_by_size
from tallyhouse.llm.frames import column, materialize_lookup, text_or_empty
from tallyhouse.llm.page_decoding import decode_page
from tallyhouse.llm.warc_records import (
    ArchiveWriter,
    Extent,
    coalesce_extents,
    has_digest_mismatch,
    format_record,
    extract_http_header,
    build_http_header,
    extract_http_payload,
    parse_record,
    read_extents,
    scan_archive,
    sha1_base32,
)
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import temporary_tables

ARCHIVE_BYTES = 1 << 30
# A task buffers an archive's index rows until the archive's final file name is known.
ARCHIVE_RECORDS = 50_000
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 8 << 20

# Sidecar file that points to the archives when they are stored outside the index's folder.
_ARCHIVE_LOCATION_FILE = "_archives_at"
# The profile that the WARC 1.1 standard prescribes for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORDS = pa.schema(
    _RECORD_FIELDS | {"payload": pa.binary(), "http_head": pa.binary()}
)
_PAGES = pa.schema(_RECORD_FIELDS | {"html": pa.string()})
_INDEX = pa.schema(
    _RECORD_FIELDS
    | {
        "payload_bytes": pa.int64(),
        "payload_record": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new folder and return the index. IDs must be integers.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the row with the smallest ID becomes the response
    and the others become revisit records. Null IDs sort last, ties go to the smaller URL, and
    exact duplicate rows are written as identical records. A missing URL gets the target URI
    `about:blank`; the index keeps URLs as given. Other columns are ignored. Empty input produces
    an empty index and no archive.
    """
    rows = pages.select(
        column(id_col).cast("long").alias("page_id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    root = Location(pages.sparkSession, folder)
    archives_uri = (root / "archives").uri()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_archives(
            _iter_pages(batches), archives_uri, warc_date, archive_bytes
        )

    index = _with_originals(rows, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX)
    )
    index.write.parquet((root / "index").path)
    return read_index(pages.sparkSession, folder)


def index_warc(spark: SparkSession, archives_path: str, folder: str) -> DataFrame:
    """Index all `.warc.gz` files under `archives_path` into a new folder for `read_warc`.

    Files are indexed in place. Each is scanned once, by one task, and must be WARC 1.0 or 1.1
    with per-record compression; a corrupt file fails the job. HTTP responses and all revisits are
    indexed, while request and metadata records are skipped. Revisits are matched to responses
    across files by the declared digest. `page_id` is null unless the record declares one. The
    index is empty if there are no files.
    """
    root = Location(spark, folder)
    archives_uri = Location(spark, archives_path).uri()
    prefix = unquote(urlsplit(archives_uri).path).rstrip("/") + "/"

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            records = scan_archive(
                archives_uri, unquote(urlsplit(uri).path).removeprefix(prefix)
            )
            for entries in batched(_iter_index_entries(records), ARCHIVE_RECORDS):
                yield pa.RecordBatch.from_pylist(list(entries), _INDEX)

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.load(archives_path, format="binaryFile").select(
        "_metadata.file_path"
    )
    with temporary_tables(spark) as store:
        entries = store(
            files.mapInArrow(scan_partition, from_arrow_schema(_INDEX)),
            "scanned-records",
        )
        responses = entries.where("record_type = 'response'")
        revisits = entries.where("record_type = 'revisit'").drop(
            "payload_digest", "payload_bytes"
        )
        payload_lookup = materialize_lookup(
            responses.groupBy("payload_record")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("payload_digest", "payload_bytes")
                )
            )
            .join(revisits.select("payload_record").distinct(), "payload_record"),
            "revisited-payloads",
            store,
        )
        resolved = revisits.join(payload_lookup, "payload_record", "left").fillna(
            {"payload_bytes": 0}
        )
        responses.unionByName(resolved).write.parquet((root / "index").path)
    (root / _ARCHIVE_LOCATION_FILE).write_text(archives_uri)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record. A response and its revisits share `payload_record`."""
    index = Location(spark, folder) / "index"
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(index.path)


def read_warc(
    spark: SparkSession,
    folder: str,
    where: Column | str = "true",
    max_gap: int = MAX_GAP_BYTES,
) -> DataFrame:
    """Read the records whose index rows match `where`, including their full payloads.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_digest`, `payload` and
    `http_head`. A revisit takes the last three from its response, even if `where` excludes that
    response; they are null if no archive contains it. A payload that does not match its declared
    SHA-1 fails the job. Ranges at most `max_gap` bytes apart are coalesced into one read.

    Work is partitioned by each record's own file and offset, so a page with many revisits does
    not cause skew.
    """
    index = read_index(spark, folder).withColumn("extent", struct(*Extent._fields))
    selected = index.where(where)
    is_revisit = col("record_type") == "revisit"
    revisit_keys = selected.where(is_revisit).select("payload_record").distinct()
    source_extents = materialize_lookup(
        index.where(~is_revisit)
        .join(revisit_keys, "payload_record")
        .groupBy("payload_record")
        .agg(F.min("extent").alias("source")),
        "revisited-records",
    )
    responses = selected.where(~is_revisit).withColumn("source", col("extent"))
    requests = (
        responses.unionByName(
            selected.where(is_revisit).join(source_extents, "payload_record", "left")
        )
        .select("url", "payload_bytes", "extent", "source")
        .repartitionByRange("extent.file", "extent.offset")
        .sortWithinPartitions("extent.file", "extent.offset")
    )
    root = Location(spark, folder)
    archives_uri = (root / _ARCHIVE_LOCATION_FILE).read_text() or (
        root / "archives"
    ).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch["payload_bytes"].to_numpy(), MAX_READ_BYTES
            ):
                records = _fetch_records(
                    batch[chunk].to_pylist(), archives_uri, max_gap
                )
                yield pa.RecordBatch.from_pylist(list(records), _RECORDS)

    return requests.mapInArrow(read_partition, from_arrow_schema(_RECORDS))


def decode_pages(records: DataFrame) -> DataFrame:
    """Decode the output of `read_warc`, replacing `payload` and `http_head` with `html`.

    All rows are kept. `html` is null if the payload is missing or `decode_page` cannot decode it.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffered_chars = [], 0
        for record in _iter_pages(batches):
            header = record.pop("http_head")
            payload = record.pop("payload")
            pages.append(
                record
                | {"html": None if header is None else decode_page(header, payload)}
            )
            buffered_chars += len(pages[-1]["html"] or "")
            if buffered_chars >= CHUNK_BYTES or len(pages) == ARCHIVE_RECORDS:
                yield pa.RecordBatch.from_pylist(pages, _PAGES)
                pages, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(pages, _PAGES)

    null_filled = records.withColumn("payload", coalesce("payload", lit(b"")))
    return null_filled.mapInArrow(decode_partition, from_arrow_schema(_PAGES))


def _with_originals(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each revisit's `original` page. Match on SHA-256, as SHA-1 collisions can be forged."""
    page_key = struct(col("page_id").isNull().alias("nameless"), "page_id", "url")
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    originals = materialize_lookup(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "original-pages",
    )
    original = when(col("original") != page_key, col("original"))
    joined = rows.join(originals, "content", "left")
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["payload"]).to_numpy(), CHUNK_BYTES
        ):
            yield from batch[chunk].to_pylist()


def _write_archives(
    pages: Iterator[dict], archives_uri: str, warc_date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    for archive_number, first_page in zip(count(), pages):
        writer = ArchiveWriter(
            archives_uri,
            f"pages-{TaskContext.get().partitionId():06d}-{archive_number:03d}",
        )
        entries = []
        for page in chain([first_page], pages):
            record, entry = _build_record(page, warc_date)
            entries.append(
                entry | {"offset": writer.append(record), "length": len(record)}
            )
            if writer.size >= archive_bytes or len(entries) == ARCHIVE_RECORDS:
                break
        file_name = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in entries], _INDEX
        )


def _build_record(page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Build a page's compressed record and its index entry, without file, offset or length."""
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    entry = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("Refers-To-Page-ID"),
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload_record": fields.get("WARC-Refers-To", fields["WARC-Record-ID"]),
    }
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return (
        format_record(
            non_null_fields,
            build_http_header(len(payload)) + (b"" if original else payload),
        ),
        entry,
    )


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    record_key = repr((page["page_id"], page["url"], digest, warc_date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _iter_index_entries(
    records: Iterable[tuple[Extent, dict[str, str], bytes]],
) -> Iterator[dict]:
    for extent, fields, block in records:
        url = fields.get("WARC-Target-URI", "").removeprefix("<").removesuffix(">")
        entry = _parse_record_metadata(fields) | extent._asdict() | {"url": url or None}
        declared_digest = fields.get("WARC-Payload-Digest")
        if entry["record_type"] == "revisit":
            yield entry | {"payload_record": declared_digest}
        elif entry["record_type"] == "response" and block.startswith(b"HTTP/"):
            payload = extract_http_payload(block)
            digest = sha1_base32(payload)
            yield entry | {
                "payload_digest": digest,
                "payload_bytes": len(payload),
                "payload_record": declared_digest or f"sha1:{digest}",
            }


def _parse_record_metadata(fields: dict[str, str]) -> dict:
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
    }


def _fetch_records(
    requests: list[dict], archives_uri: str, max_gap: int
) -> Iterator[dict]:
    extent_pairs = [
        (Extent(**r["extent"]), Extent(**(r["source"] or r["extent"])))
        for r in requests
    ]
    extent_groups = coalesce_extents(
        chain.from_iterable(extent_pairs), max_gap, MAX_READ_BYTES
    )
    gzip_members = dict(read_extents(archives_uri, extent_groups))
    for request, (extent, source_extent) in zip(requests, extent_pairs):
        fields, block = parse_record(gzip_members[extent])
        record = _parse_record_metadata(fields) | {"url": request["url"]}
        if request["source"]:
            block = (
                block
                if source_extent == extent
                else parse_record(gzip_members[source_extent])[1]
            )
            payload = extract_http_payload(block)
            digest = sha1_base32(payload)
            record |= {
                "payload_digest": digest,
                "payload": payload,
                "http_head": extract_http_header(block),
            }
            if has_digest_mismatch(fields, block, digest):
                raise ValueError(f"The payload of {extent} does not match its digest")
        yield record
