"""Test WARC round trips, index lookups and file format compatibility with other tools."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import capture_index
from ledgerloom.llm.warc import WebArchive
from ledgerloom.operators.frames import create_local_dataframe
from tests.comparison import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
ROWS = [
    (5, "http://ünï.example.org/a b\r\nX: y", SHARED_HTML),
    *(
        (page_id, "https://www.example.com/hot", SHARED_HTML)
        for page_id in range(10, 60)
    ),
    *(
        (page_id, f"http://blog.example.com/{page_id}", f"page {page_id}")
        for page_id in range(60, 120)
    ),
    *((page_id, "http://example.com:8080/99", "x" * 99) for page_id in (1, 2)),
    *((page_id, "http://example.community/100", "é" * 50) for page_id in (3, 4, 4)),
    (6, None, None),
    (7, "", ""),
    (8, "not a url", "long " * 1_000_000),
    (None, "http://examples.com/", SHARED_HTML),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WebArchive:
    archive = WebArchive(spark, str(tmp_path_factory.mktemp("archive")))
    pages_df = create_local_dataframe(spark, ROWS, PAGE_SCHEMA).withColumns(
        {"payload": lit(1), "original": lit(2)}
    )
    archive.write(pages_df, file_bytes=5000, block_lines=4)
    return archive


def test_all_pages_round_trip_through_index(archive, frame):
    captures_df = archive.captures(frame(PAGE_SCHEMA, *ROWS))
    expected_records = []
    for page_id, url, html in ROWS:
        payload = (html or "").encode()
        original_id = {SHARED_HTML: 5, "é" * 50: 3}.get(html, page_id)
        length_and_digest = len(payload), hashlib.sha256(payload).hexdigest()
        if page_id == original_id:
            expected_records.append(
                (page_id, url, "response", None, *length_and_digest, payload)
            )
        else:
            expected_records.append(
                (page_id, url, "revisit", original_id, *length_and_digest, None)
            )
    assert_same_rows(
        archive.read(captures_df).drop("refers_to_url").collect(), expected_records
    )
    expected_pages = [(page_id, url, html or "") for page_id, url, html in ROWS]
    assert_same_rows(archive.pages(captures_df).collect(), expected_pages)


def test_lookups_by_url_and_by_site(archive, frame):
    def collect_page_ids(captures_df) -> list[int]:
        return sorted(row.page_id for row in captures_df.collect())

    urls = [
        "HTTP://Example.com:80/hot#top",
        "http://blog.example.com/7",
        "http://zz.zz/",
        "a.a",
    ]
    assert collect_page_ids(archive.captures(frame("url string", *zip(urls)))) == list(
        range(10, 60)
    )
    sites_df = frame("url string", ("example.com",), ("blog.example.com",))
    assert collect_page_ids(archive.site_captures(sites_df)) == [1, 2, *range(10, 120)]


def test_lookup_reads_one_directory_and_one_block(archive, spark, monkeypatch):
    key = "com,example,blog)/77"
    ranges_read = []
    original_read = capture_index.read_members
    files = spark.read.parquet(f"{archive.folder}/index/files").collect()
    (file,) = (row for row in files if row.first_key <= key <= row.last_key)
    monkeypatch.setattr(
        capture_index,
        "read_members",
        lambda folder, ranges: ranges_read.extend(ranges)
        or original_read(folder, ranges),
    )
    lines = capture_index._search_file(
        f"file://{archive.folder}/index", file[2:], [(key, key)]
    )
    assert len(list(lines)) == 1 and len(ranges_read) == 2 and len(files) > 1


def test_files_are_plain_gzip_with_well_formed_records(archive):
    records = []
    for file in Path(archive.folder, "records").iterdir():
        data = gzip.decompress(file.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([ -~]+)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            records.append(fields)
            data = data[length + 4 :]
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    referenced_ids = {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    }
    assert len(referenced_ids) == 2 and referenced_ids < response_ids
    assert len(records) == len(ROWS) and not any("X" in record for record in records)


def test_write_raises_if_archive_exists(archive, frame):
    with pytest.raises(FileExistsError):
        archive.write(frame(PAGE_SCHEMA))


def test_empty_archive_returns_no_records(spark, frame, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(frame(PAGE_SCHEMA))
    assert archive.read(archive.captures(frame("url string", ("a.b",)))).collect() == []


def test_url_key_canonicalises_urls(frame):
    expected_keys = {
        "https://me@WWW.Example.com:443/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://a.b.org:81": "org,b,a:81)/",
        "http://[::1]/x y?": "[::1])/x%20y",
        None: ")/",
    }
    urls_df = frame("url string", *zip(expected_keys))
    assert (
        dict(urls_df.select("url", capture_index.url_key(col("url"))).collect())
        == expected_keys
    )
