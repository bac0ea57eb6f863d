"""WARC round-trip tests: write pages, then fetch them via the index. All sites and pages are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from linkaudit.filesystem import Location
from linkaudit.llm.capture_index import CaptureIndex, list_shards
from linkaudit.llm.queries import archived_pages
from linkaudit.llm.urls import url_key
from linkaudit.llm.warc import fetch_pages, write_archive
from linkaudit.llm.warc_records import Capture, page_record, parse_record
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql_definition, to_multiset

SHARED_PAYLOAD = "é" * 50
SHORT_PAYLOAD = "x" * 99
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df.coalesce(3))


def read_warc_headers(path) -> list[dict]:
    """Return each record's header fields by scanning the file sequentially, without the index."""
    content = gzip.decompress(path.read_bytes())
    records = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        records.append(dict(line.split(": ", 1) for line in lines))
        length = int(records[-1]["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        content = content[length + 4 :]
    return records


def test_edge_case_and_duplicate_pages_round_trip(spark, as_if_large, tmp_path):
    urls = [
        None,
        "",
        "not a url",
        "http://a.example/\r\nX: é\t",
        "http://a.example/" + "p" * 9000,
    ]
    payloads = [*EDGE_CASE_TEXTS, FORGED_WARC_RECORD, SHORT_PAYLOAD, SHORT_PAYLOAD]
    responses = [(n, urls[n % 5], html) for n, html in enumerate(payloads)]
    responses += [
        (50, "http://b.example/", generate_text(1, 70_000)),
        *[(-3, None, SHARED_PAYLOAD)] * 2,
    ]
    responses += [(None, "http://c.example/", generate_text(2))] * 2
    revisits = [
        (n, "http://b.example/", SHARED_PAYLOAD) for n in (None, 50, *range(100, 160))
    ]
    pages_df = make_pages_df(spark, responses + revisits)
    folder = str(tmp_path / "a b%")

    write_archive(pages_df, folder, file_bytes=3000, block_lines=4)
    fetched_df = fetch_pages(pages_df, folder).select(
        "page_id", "record_type", "refers_to", "payload"
    )

    expected = [
        (n, "response", None, (html or "").encode()) for n, _, html in responses
    ]
    expected += [(n, "revisit", -3, SHARED_PAYLOAD.encode()) for n, _, _ in revisits]
    assert to_multiset(fetched_df) == to_multiset(expected)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    rows = [
        (n, f"https://s{n % 7}.example/{n // 14}", generate_text(n % 500, 30))
        for n in range(700)
    ]
    capture_date = datetime(2024, 5, 6, tzinfo=UTC)
    write_archive(
        make_pages_df(spark, rows),
        str(folder),
        capture_date,
        file_bytes=10**5,
        block_lines=8,
    )
    return folder


def test_archive_files_are_valid_warc(archive):
    files = [read_warc_headers(path) for path in (archive / "warc").glob("*.warc.gz")]
    assert len(files) > 3 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in files
    )
    records_by_id = {
        record["WARC-Record-ID"]: record for records in files for record in records[1:]
    }
    assert len(records_by_id) == 700
    assert {r["WARC-Date"] for r in records_by_id.values()} == {"2024-05-06T00:00:00Z"}
    revisits = [
        record for record in records_by_id.values() if record["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 200
    for revisit in revisits:
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_index_lookup_reads_at_most_two_blocks(spark, archive):
    folder = Location(spark, str(archive / "index"))
    index = CaptureIndex(folder.uri, list_shards(folder))
    assert len(list(index.find(b"example,s3)/20 "))) == 2
    assert index.block.cache_info().misses <= 2
    assert len(list(index.find(b"example,s3)"))) == 100
    assert [*index.find(b"a"), *index.find(b"z"), *index.find(b"example,s3)/200")] == []


def test_fetch_returns_all_captures_of_canonical_url(spark, archive):
    urls = [
        ("HTTP://www.S3.example:80/2#top",),
        ("s3.example/2",),
        ("https://absent.example/",),
    ]
    fetched_df = fetch_pages(spark.createDataFrame(urls, "url string"), str(archive))
    assert sorted(row.page_id for row in fetched_df.collect()) == ["31", "38"]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@Blog.Example.org:443/A b?z=1&a=2#x": "org,example,blog)/a%20b?a=2&z=1",
        "http://www.example.org:8080": "org,example:8080)/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_parse_record_rejects_payload_digest_mismatch():
    capture = Capture("1", "http://a.example/", hashlib.sha256(b"right").hexdigest())
    with pytest.raises(ValueError, match="digest"):
        parse_record(page_record(capture, b"wrong", "2024-05-06T00:00:00Z", None))


def test_empty_archive_returns_no_pages(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert (
        fetch_pages(
            make_pages_df(spark, [(1, "a.example", None)]), str(tmp_path)
        ).collect()
        == []
    )


def test_archived_pages_matches_sql_definition(spark, medium_tables):
    assert_matches_sql_definition(
        archived_pages(spark, medium_tables), "archived_pages", medium_tables
    )
