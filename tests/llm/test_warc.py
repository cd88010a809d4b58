"""Tests for WARC archiving. All records are synthetic, including the corrupted ones."""

import base64
import gzip
import hashlib
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spreadscout.llm import queries, warc, warc_files
from tests.llm import samples
from tests.llm.samples import prose, table
from tests.support import assert_same_rows, collect_sorted_values

PAGES_SCHEMA = "page_id long, url string, html string"
FORGED_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 99\r\n\r\n"
ROWS = [
    (3, "http://a.example/3", FORGED_HEADER_PAYLOAD),
    (-1, "http://a.example/1", FORGED_HEADER_PAYLOAD),
    (None, "http://a.example/0", FORGED_HEADER_PAYLOAD),
    (4, None, None),
    (5, "http://a.example/é", ""),
    *[(6, "http://a.example/6", prose(1, 200_000))] * 2,
]


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(header_fields, block):
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    warc.archive_pages(
        samples.with_conflicting_columns(table(spark, ROWS, PAGES_SCHEMA)),
        str(tmp_path),
    )
    expected_pages = [(page_id, url, html or "") for page_id, url, html in ROWS]
    assert_same_rows(warc.read_pages(spark, str(tmp_path)), expected_pages)
    original_ids = [-1, None, -1, None, 4, None, 6]
    expected_index = [
        (
            page_id,
            *payload_length_and_digest(html),
            "response" if original_id is None else "revisit",
            original_id,
            url,
        )
        for (page_id, url, html), original_id in zip(ROWS, original_ids, strict=True)
    ]
    assert_same_rows(warc.read_index(spark, str(tmp_path)), expected_index)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3


def test_small_payloads_remain_responses_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages_df = table(
        spark, [(n, "x\r\nWARC-Type: revisit", "hi") for n in (1, 1)], PAGES_SCHEMA
    )
    warc.archive_pages(
        pages_df, str(tmp_path), datetime(2024, 1, 31), min_revisit_bytes=3
    )
    expected_pattern = (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n"
        "WARC-Date: 2024-01-31T00:00:00Z\r\nWARC-Target-URI: x%0D%0AWARC-Type: revisit\r\n"
        f"WARC-Payload-Digest: sha1:{payload_length_and_digest('hi')[1]}\r\nPage-ID: 1\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        "(?s:HTTP/1.1 200 OK.{59})\r\n\r\nhi\r\n\r\n"
    )
    first, second = collect_sorted_values(
        warc.read_records(spark, str(tmp_path)), "record"
    )
    assert first != second and all(
        re.fullmatch(expected_pattern.encode(), raw_record)
        for raw_record in (first, second)
    )


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    http_header = b"Content-Type: application/http\r\n"
    image = bytes(range(256)) + b"\r\n\r\n"
    records = [
        record(
            b"warc-type:warcinfo\r\nX-Odd:  \xff\r\n folded\r\n", b"software: none\r\n"
        ),
        record(http_header, b"HTTP/1.0 200 OK\r\nContent-Length: 1\r\n\r\n" + image),
        record(b"WARC-Type: resource\r\n", image),
        *[record(http_header, b"")] * 2,
    ]
    crawl_dir, archive_dir, export_dir = (
        tmp_path / name for name in ("crawl", "archive", "export")
    )
    crawl_dir.mkdir()
    (crawl_dir / "a.warc").write_bytes(records[0])
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    warc.archive_records(
        warc_files.read_warc_files(spark, str(crawl_dir)), str(archive_dir)
    )
    restored_df = warc.read_records(spark, str(archive_dir))
    assert collect_sorted_values(restored_df, "record") == sorted(records)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 3
    warc_files.write_warc_files(restored_df, str(export_dir), records_per_file=1)
    exported = (file.read_bytes() for file in export_dir.glob("part-*"))
    assert sorted(filter(None, exported)) == sorted(records)


@pytest.mark.parametrize("content", [record(b"", b"payload")[:-6], b"<html>"])
def test_malformed_file_raises(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match="WARC record"):
        warc_files.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("payloads", [[], [b"altered"]])
def test_missing_or_corrupted_payload_raises(spark, tmp_path, payloads):
    address = hashlib.sha256(b"original").digest()
    headers_df = table(spark, [(b"header", address)], "header binary, address binary")
    payloads_df = table(
        spark,
        [(address, payload) for payload in payloads],
        "address binary, payload binary",
    )
    headers_df.write.parquet(f"{tmp_path}/headers")
    payloads_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="Missing or damaged payload"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_hash_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "digest", lambda payload: F.lit(b"same"))
    with pytest.raises(ValueError, match="same address"):
        warc.archive_pages(table(spark, ROWS[:4], PAGES_SCHEMA), str(tmp_path))
    assert not (tmp_path / "headers").exists()


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_index(spark, str(tmp_path)).collect() == []


def test_query_on_stored_pages(spark, data_root):
    original_id_by_html, expected = {}, []
    pages = samples.read_stored_rows(data_root / "sf0.01", "pages", "page_id", "html")
    for page_id, html in sorted(pages):
        original_id = original_id_by_html.setdefault(html or "", page_id)
        type_and_original_id = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, *payload_length_and_digest(html), *type_and_original_id)
        )
    assert_same_rows(
        queries.warc_archive(spark, str(data_root / "sf0.01")).drop("url"), expected
    )
