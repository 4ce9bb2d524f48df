"""Tests for WARC reading and revisit resolution. All records, valid or malformed, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, isnotnull, substring_index

from claimloom.llm.revisits import resolve_revisits
from claimloom.llm.urls import canonical_url
from claimloom.llm.warc import read_warc, parse_records
from claimloom.operators.literals import literal_table
from tests.support import assert_rows_equal, to_tuples

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"
PAGE_BYTES = b"\xff\x00caf\xe9\r\n\r\nWARC/1.1\r\n\n\nend"


def record(
    name: str, url: str, hours: float | None, fields: str, block: bytes
) -> bytes:
    date = (
        "soon"
        if hours is None
        else f"{START_TIME + timedelta(hours=hours):%Y-%m-%dT%H:%M:%SZ}"
    )
    header = f"WARC/1.1\r\n{fields}\r\nWARC-Record-ID: {name}\r\nwarc-date: {date}\r\n"
    return (
        f"{header}WARC-Target-URI: {url}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def response(
    name, url, hours, headers='ETag: "1"', body=PAGE_BYTES, status=200, fields=""
):
    block = f"HTTP/1.1 {status} OK\r\n{headers}\r\n\r\n".encode() + body
    return record(name, url, hours, f"WARC-Type: response{fields}", block)


def revisit(name, url, hours, headers='ETag: "1"', profile="server-not-modified"):
    block = (
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode() if headers else b""
    )
    fields = f"WARC-Type: revisit\r\nWARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}"
    return record(name, url, hours, fields, block)


def resolved(spark, records: list):
    return resolve_revisits(
        literal_table(spark, [(raw,) for raw in records], "record binary")
    )


def test_outcomes(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    records = [
        *[response("first", "http://a.example/", 1, f'ETag: "1"\r\n{last_modified}')]
        * 2,
        response("second", "http://a.example/", 50, 'ETag: "2"', b"new"),
        response("error", "http://a.example/", 2, status=500),
        response("cut", "http://a.example/", 3, fields="\r\nWARC-Truncated: length"),
        response("plain 304", "http://a.example/", 4, body=b"", status=304),
        *[revisit("same", "<HTTPS://www.A.example:443?utm_source=x#top>", 30)] * 2,
        revisit("weak", "http://a.example/", 900, 'etag: W/"2"'),
        revisit("by date", "http://a.example/", 5, last_modified),
        revisit(
            "tag overrules date",
            "http://a.example/",
            5,
            f'ETag: "9"\r\n{last_modified}',
        ),
        revisit("stale", "http://a.example/", 51),
        revisit("bare", "http://a.example/", 5, ""),
        revisit("at once", "http://a.example/", 1),
        revisit("elsewhere", "http://a.example/b", 5),
        revisit("undated", "http://a.example/", None),
        revisit("nowhere", "", 5),
        revisit(
            "by digest", "http://a.example/", 5, profile="identical-payload-digest"
        ),
        *(None, b"", b"\xff junk"),
    ]
    expected = [
        *[("same", "first", "resolved", PAGE_BYTES)] * 2,
        ("plain 304", "first", "resolved", PAGE_BYTES),
        ("by date", "first", "resolved", PAGE_BYTES),
        ("weak", "second", "resolved", b"new"),
        ("tag overrules date", "first", "changed", None),
        ("stale", "second", "changed", None),
        ("bare", "first", "unverified", None),
        *((name, None, "no_response", None) for name in ("at once", "elsewhere")),
        *((name, None, "no_response", None) for name in ("undated", "nowhere")),
    ]
    actual_df = resolved(spark, records).select(
        "record_id", "response_id", "outcome", "payload"
    )
    assert_rows_equal(actual_df, expected)


def test_only_permitted_headers_are_merged(spark):
    cached = 'Content-Length: 9\r\nETag: "1"\r\nVary: a\r\nVary: b\r\nX-Hop: old\r\nLink: <a:b>'
    updates = 'content-length: 0\r\nETAG: "1"\r\nvary: c,\r\n d\r\n'
    updates += "Connection: te, X-Hop\r\nX-Hop: new"
    records = [
        response("r", "a.example", 0, cached),
        revisit("v", "a.example", 1, updates),
    ]
    merged_headers = [
        tuple(header) for header in resolved(spark, records).first().headers
    ]
    unchanged_headers = [("Content-Length", "9"), ("X-Hop", "old"), ("Link", "<a:b>")]
    assert merged_headers == [*unchanged_headers, ("ETAG", '"1"'), ("vary", "c, d")]


def test_matches_latest_prior_response_across_days_and_timestamp_ties(
    spark, no_broadcast
):
    rng = random.Random(1)
    fetches = [
        (rng.choice("aaaabcdefg"), rng.randrange(400), f"r{i}", i % 6 == 0)
        for i in range(900)
    ]
    expected = []
    for url, hours, name, is_response in fetches:
        prior = [
            (ts, rid)
            for uri, ts, rid, is_ok in fetches
            if is_ok and uri == url and ts < hours
        ]
        expected += [] if is_response else [(name, max(prior, default=(0, None))[1])]
    records = [
        (response if is_ok else revisit)(name, url, ts)
        for url, ts, name, is_ok in fetches
    ]
    assert_rows_equal(
        resolved(spark, records).select("record_id", "response_id"), expected
    )


def test_empty_input_returns_no_revisits(spark):
    assert_rows_equal(
        resolve_revisits(spark.createDataFrame([], "record binary, url int")), []
    )


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTP://u:p@WWW.Example.COM:80": "example.com/",
        "https://example.com:80/A/./b/../%7ec%2f/..?": "example.com:80/A/",
        "http://example./../%7Ec%2f//d?b=2&utm_medium=x&&a=%41#f?g": "example/~c%2F//d?a=A&b=2",
        "ftp://example.com/100%": "ftp://example.com/100%",
        "": None,
        None: None,
    }
    urls_df = literal_table(spark, [(url,) for url in expected], "url string")
    assert (
        dict(to_tuples(urls_df.withColumn("key", canonical_url(col("url")))))
        == expected
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_read_warc_splits_records_and_reports_truncated_files(spark, tmp_path, pack):
    lf_only_block = b"HTTP/1.0 200 OK\nETag: x\n\n" + PAGE_BYTES
    records = [
        response("a", "a.example", 0),
        response("b", "b.example", 1, body=PAGE_BYTES * 500_000),
        record("c", "c.example", 2, "WARC-Type: response", lf_only_block),
    ]
    members = [pack(raw + b"\r\n\r\n") for raw in records]
    (tmp_path / "whole.warc").write_bytes(b"".join(members))
    (tmp_path / "cut.warc").write_bytes(members[0] + members[2][:-20])
    df = read_warc(spark, str(tmp_path))
    actual = df.select(substring_index("file", "/", -1), "record", isnotnull("error"))
    expected = [("whole.warc", raw, False) for raw in records]
    assert_rows_equal(
        actual, [*expected, ("cut.warc", records[0], False), ("cut.warc", None, True)]
    )
    payloads_df = parse_records(df.filter(col("file").endswith("whole.warc"))).select(
        "payload"
    )
    assert_rows_equal(
        payloads_df, [(PAGE_BYTES,), (PAGE_BYTES * 500_000,), (PAGE_BYTES,)]
    )
