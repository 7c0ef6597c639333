"""Write deduplicated web archives (WARC 1.1) and look up their records by URL.

An archive is a directory: ``records`` holds the WARC files, with one gzip member per record,
``index`` holds the two-level capture index, and ``captures`` holds the same entries as a table.
Reads use the index to fetch only the requested byte ranges, so payloads are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from musterline.llm.batches import slice_by_bytes
from musterline.llm.blobs import StorageFolder, GzipMemberWriter
from musterline.llm.capture_index import lookup_prefixes, url_key, write_index
from musterline.llm.frames import text_or_empty
from musterline.sources import files
from musterline.sources.scratch import materialize_lookup, materialize

# Below this size, a revisit record would take more space than the payload it deduplicates.
MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1_000_000_000
RECORDS_PER_FILE = 200_000

_READ_BYTES_PER_TASK = 128 * 1024 * 1024
_PAYLOAD_BYTES_PER_BATCH = 8 * 1024 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "url": pa.string(),
        "digest": pa.string(),
        "original_key": pa.string(),
        "place": _LOCATION_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame, archive_dir: str, captured_at: datetime | None = None
) -> None:
    """Write one WARC record per row of page_id (an integer), url and html to a new ``archive_dir``.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at
    least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest id is written as a
    response and the others as revisits. Rows with that same id or a null id are also responses.
    A null url is recorded as ``about:blank``; other columns are ignored. ``captured_at`` defaults
    to the current time.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, archive_dir):
        raise FileExistsError(f"{archive_dir} is not empty")
    uri = files.ensure_folder(spark, f"{archive_dir}/records")
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, entries = None, []
        for chunk in (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["payload"])
        ):
            for page in chunk.to_pylist():
                writer = writer or GzipMemberWriter(StorageFolder(uri), ".warc.gz")
                byte_range = writer.add(format_record(page, warc_date))
                entries.append(
                    ([page[name] for name in _CAPTURE_SCHEMA.names[:-1]], byte_range)
                )
                if writer.size >= TARGET_FILE_BYTES or len(entries) >= RECORDS_PER_FILE:
                    yield _build_capture_batch(writer.finish(), entries)
                    writer, entries = None, []
        if entries:
            yield _build_capture_batch(writer.finish(), entries)

    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    _mark_revisits(pages).mapInArrow(write_partition, schema).write.parquet(
        f"{archive_dir}/captures"
    )
    captures = spark.read.schema(schema).parquet(f"{archive_dir}/captures")
    entry = F.to_json(F.struct(*_CAPTURE_SCHEMA.names[1:])).alias("entry")
    write_index(captures.select("key", entry), f"{archive_dir}/index")


def read_captures(keys: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records matching ``keys`` on page_id and url. See ``read_prefixes`` for the schema."""
    return read_prefixes(
        keys.select(_capture_key("url", "page_id").alias("prefix")), archive_dir
    )


def read_urls(urls: DataFrame, archive_dir: str) -> DataFrame:
    """Read all records whose URL has the same ``url_key`` as a url in ``urls``."""
    prefix = F.concat(url_key(F.col("url")), F.lit(" "))
    return read_prefixes(urls.select(prefix.alias("prefix")), archive_dir)


def read_prefixes(prefixes: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records matching each distinct key ``prefix``, e.g. ``org,example)`` for a site.

    Returns page_id, url, record_type, refers_to (the original's page_id for a revisit, otherwise
    null) and the full payload. A revisit's payload is read from the original record.
    """
    spark = prefixes.sparkSession
    uri = files.resolve_uri(spark, f"{archive_dir}/records")

    def lookup_captures(keys: DataFrame) -> DataFrame:
        entry = F.from_json("entry", from_arrow_schema(_CAPTURE_SCHEMA)).alias("entry")
        return (
            lookup_prefixes(keys, f"{archive_dir}/index")
            .select("prefix", entry)
            .select("prefix", "entry.*")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_reader = StorageFolder(uri)
        original_reader = StorageFolder(uri)
        records = []
        batch_bytes = 0
        for capture in (row for batch in batches for row in batch.to_pylist()):
            raw = record_reader.read(*capture["place"].values())
            (fields, payload), original_fields = parse_record(raw), {}
            if fields["WARC-Type"] == "revisit":
                original_fields, payload = parse_record(
                    original_reader.read(*capture["original"].values())
                )
            page_id = _parse_page_id(fields)
            refers_to = _parse_page_id(original_fields)
            records.append(
                (page_id, capture["url"], fields["WARC-Type"], refers_to, payload)
            )
            batch_bytes += len(raw) + len(payload)
            if batch_bytes >= _PAYLOAD_BYTES_PER_BATCH:
                yield _batch(records, _RECORD_SCHEMA)
                records, batch_bytes = [], 0
        yield _batch(records, _RECORD_SCHEMA)

    matches = materialize(lookup_captures(prefixes).drop("prefix", "key"))
    originals = (
        lookup_captures(matches.select(F.col("original_key").alias("prefix")))
        .groupBy(F.col("prefix").alias("original_key"), "digest")
        .agg(F.min("place").alias("original"))
    )
    # Spark would size partitions by the index entries, which are far smaller than their records.
    stored_bytes = matches.agg(F.sum("place.length")).first()[0] or 0
    num_partitions = max(
        stored_bytes // _READ_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        matches.join(
            materialize_lookup(materialize(originals)),
            ["original_key", "digest"],
            "left",
        )
        .select("url", "place", "original")
        .repartitionByRange(num_partitions, "place")
        .sortWithinPartitions("place")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def format_record(page: Mapping, warc_date: str) -> bytes:
    """Serialize a page as a WARC record: a revisit if it has an ``original``, else a response."""
    original = page["original"]
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one record into its header fields and HTTP payload.

    Raises ``ValueError`` if the record is truncated or has trailing data.
    """
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return fields, body[:length].partition(_BLANK_LINE)[2]


def _mark_revisits(pages: DataFrame) -> DataFrame:
    """Add each page's payload digest and, for revisits, the ``original`` page it duplicates."""
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        hashed.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= MIN_REVISIT_BYTES)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where(F.col("last") > F.col("original.page_id"))
        .drop("last")
    )
    is_revisit = F.col("page_id") > F.col("original.page_id")
    return hashed.join(
        materialize_lookup(materialize(duplicate_digests)), "digest", "left"
    ).withColumns(
        {
            "key": _capture_key("url", "page_id"),
            "original_key": F.when(
                is_revisit, _capture_key("original.url", "original.page_id")
            ),
            "original": F.when(is_revisit, F.col("original")),
        }
    )


def _capture_key(url: str, page_id: str) -> Column:
    """Build the index key. The id spreads a hot URL's captures across blocks and shards."""
    return F.format_string(
        "%s %s;", url_key(text_or_empty(url)), F.col(page_id).cast("long")
    )


def _build_capture_batch(file: str, entries: list[tuple]) -> pa.RecordBatch:
    return _batch(
        [(*values, (file, *byte_range)) for values, byte_range in entries],
        _CAPTURE_SCHEMA,
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _format_headers(start_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(page: Mapping, digest: str, warc_date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _parse_page_id(fields: Mapping[str, str]) -> int | None:
    return int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
