"""Round-trip tests for WARC archives and the capture index. All URLs are synthetic."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterline.llm import capture_index, warc
from musterline.llm.blobs import StorageFolder, GzipMemberWriter
from musterline.llm.comparison_sql import ARCHIVED_RECORDS_SQL
from musterline.llm.queries import warc_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_sql,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, load_rows

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
EDGE_CASE_URLS = [
    None,
    "",
    "no url",
    "http://x.example/\r\nWARC-Type: revisit",
    "http://é.example/🙂\t",
    "http://[::1]:8/",
]
PAGES = [
    *((n, f"https://site{n % 3}.example/{n}", f"<p>{n}</p>") for n in range(30)),
    *((n, "http://hot.example/" + "x" * 300, WARC_LIKE_PAYLOAD) for n in range(30, 60)),
    *((60 + n, EDGE_CASE_URLS[n % 6], html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    (None, "http://nameless.example", WARC_LIKE_PAYLOAD),
    (0, "https://site0.example/0", "<p>0</p>"),
]


def to_expected_records(pages):
    return [
        (
            page_id,
            url,
            *(("revisit", 30) if page_id in range(31, 60) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in pages
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = f"{tmp_path_factory.mktemp('web')}/an archive"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(capture_index, "LINES_PER_BLOCK", 2)
        patch.setattr(warc, "RECORDS_PER_FILE", 10)
        warc.write_archive(
            with_conflicting_columns(
                make_dataframe(spark, "pages", PAGES), "digest", "key"
            ),
            archive_dir,
        )
    return archive_dir


def test_round_trip_matches_reference_sql(spark, sample_dir, tmp_path):
    pages = [tuple(row.values()) for row in load_rows(sample_dir, "pages")]
    duplicate_payloads = [pages[0][2], None, "é" * 50, "x" * 99] * 2
    corpus_dir = write_corpus(
        tmp_path,
        pages=pages
        + [(-1 - n, None, html) for n, html in enumerate(duplicate_payloads)],
    )
    assert_same_rows(
        warc_round_trip(spark, corpus_dir), by_sql(ARCHIVED_RECORDS_SQL, corpus_dir)
    )


def test_reads_all_pages_despite_orphan_files_from_failed_tasks(spark, archive):
    for should_commit in (False, True):
        orphan_writer = GzipMemberWriter(
            StorageFolder(Path(archive, "records").as_uri()), ".lost"
        )
        orphan_writer.add(b"half of a record")
        if should_commit:
            orphan_writer.finish()
    assert_same_rows(
        warc.read_captures(make_dataframe(spark, "pages", PAGES), archive),
        to_expected_records(PAGES),
    )


def test_lookup_by_url_and_by_prefix(spark, archive):
    urls = [
        "HTTP://www.site1.example:80/1#top",
        PAGES[30][1],
        "http://absent.example",
        "zzz",
    ]
    by_url_df = warc.read_urls(
        make_dataframe(spark, "pages", [(None, url) for url in urls]), archive
    )
    assert_same_rows(by_url_df, to_expected_records([PAGES[1], *PAGES[30:60]]))
    by_prefix_df = warc.read_prefixes(
        spark.sql("SELECT 'example,site2)' AS prefix"), archive
    )
    assert_same_rows(by_prefix_df, to_expected_records(PAGES[2:30:3]))


def test_key_lookup_reads_block_directory_and_at_most_two_blocks(
    spark, archive, monkeypatch
):
    read_calls, original_read = [], StorageFolder.read
    monkeypatch.setattr(
        StorageFolder,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    first_key, _, *location = capture_index._read_shard_metadata(
        spark, f"{archive}/index"
    )[-1]
    reader = capture_index._ShardReader(
        StorageFolder(Path(archive, "index").as_uri()), *location
    )
    assert list(reader.entries(first_key)) and len(read_calls) <= 3


def test_files_are_standard_warc_and_can_be_read_sequentially(archive):
    record_types = []
    for file in Path(archive).glob("records/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([!-~]+)", header.decode("ascii")))
            assert header.startswith(b"WARC/1.1\r\n") and {
                "WARC-Record-ID",
                "WARC-Date",
            } < set(fields)
            record_types.append(fields["WARC-Type"])
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
    assert sorted(record_types) == sorted(
        record[2] for record in to_expected_records(PAGES)
    )


def test_rejects_truncated_record_and_existing_archive(spark, archive):
    with pytest.raises(ValueError, match="whole WARC record"):
        warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archive(make_dataframe(spark, "pages", []), archive)


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://User@WWW.Blog.Example.org:443/A/b?z=1&a=2#top": "org,example,blog)/a/b?a=2&z=1",
        "http://example.org:8080": "org,example:8080)/",
        None: ")/",
    }
    urls_df = make_dataframe(spark, "pages", [(None, url) for url in expected_keys])
    assert (
        dict(urls_df.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected_keys
    )
