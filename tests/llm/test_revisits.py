"""Tests for revisit resolution on synthetic web archive records."""

from datetime import timedelta
from random import Random

from pyspark.sql.functions import col

from bytetally.llm.revisits import RECORD_SCHEMA, resolve_revisits
from bytetally.llm.urls import canonical_url
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.physical import settings
from tests.rows import parse_utc

URLS = {
    "HTTP://User:pw@Example.ORG.:80": "http://example.org/",
    " https://example.org:443/a/./b/../c?z=1&utm_source=x&&a=2#top ": "https://example.org/a/c?a=2&z=1",
    "https://example.org:80/A/%7euser/%2f%c3%a9/100%": "https://example.org:80/A/~user/%2F%C3%A9/100%",
    "example.org/../a//b/..?gclid=1": "http://example.org/a//",
    "http://example.org?next=http://a@b/": "http://example.org/?next=http://a@b/",
    "/no/host": None,
    "": None,
    None: None,
}


def make_record(
    record_id,
    url,
    minute,
    status,
    payload=None,
    digest=None,
    headers=(("ETag", '"1"'),),
) -> tuple:
    captured_at = (
        None if minute is None else parse_utc("2025-03-09") + timedelta(minutes=minute)
    )
    return (
        record_id,
        "revisit" if status == 304 else "response",
        url,
        captured_at,
        None,
        digest,
        status,
        headers,
        payload,
    )


def test_canonicalizes_url_variants(spark):
    urls_df = table(spark, "url string", [(url,) for url in URLS])
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == URLS


def test_revisit_resolves_to_latest_strictly_earlier_full_response(spark):
    large_payload = b"x" * 3_000_000
    records = [
        make_record("old", "a.example", 1, 200, b"old"),
        make_record("tie1", "a.example", 5, 200, b"lost the tie"),
        *[make_record("tie2", "HTTP://A.example:80/#x", 5, 200, large_payload)] * 2,
        make_record("error", "a.example", 6, 500, b"oops"),
        make_record("bodiless", "a.example", 6, 200),
        make_record("undated", "a.example", None, 200, b"?"),
        make_record("unnamed", None, 1, 200, b"?"),
        make_record(None, "b.example", 1, 200, b""),
        *(
            make_record(f"at {minute}", "a.example", minute, 304)
            for minute in (None, 1, 5, 7, 7, 8)
        ),
        make_record("nowhere", None, 9, 304),
        make_record(None, "b.example", 9, 304),
        (None,) * 9,
    ]
    resolved_df = resolve_revisits(
        with_conflicting_columns(table(spark, RECORD_SCHEMA, records))
    )
    assert_same_rows(
        resolved_df.select("record_id", "resolution", "original_id", "payload"),
        [
            *(
                (record_id, "no_original", None, None)
                for record_id in ("at None", "at 1", "nowhere")
            ),
            ("at 5", "resolved", "old", b"old"),
            *(
                (record_id, "resolved", "tie2", large_payload)
                for record_id in ("at 7", "at 7", "at 8")
            ),
            (None, "resolved", None, b""),
        ],
    )


def test_strongest_shared_validator_determines_resolution(spark):
    strong_etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    other_etag = ("ETag", '"2"')
    modified_mon = ("Last-Modified", "Mon")
    modified_fri = ("last-modified", "Fri")
    cases = [
        (
            [strong_etag, modified_mon],
            None,
            [strong_etag, modified_fri],
            None,
            "resolved",
        ),
        (
            [strong_etag, modified_mon],
            None,
            [other_etag, modified_mon],
            None,
            "validator_mismatch",
        ),
        ([strong_etag], None, [weak_etag], None, "resolved"),
        ([weak_etag], None, [strong_etag], None, "validator_mismatch"),
        ([strong_etag, modified_mon], None, [modified_mon], None, "resolved"),
        ([modified_mon], "d1", [modified_fri], "d1", "validator_mismatch"),
        (None, "d1", None, "d1", "resolved"),
        ([strong_etag], None, [modified_mon], "d1", "no_validator"),
    ]
    records = []
    for i, (
        stored_headers,
        stored_digest,
        revisit_headers,
        revisit_digest,
        _,
    ) in enumerate(cases):
        records.append(
            make_record(
                f"full{i}",
                f"{i}.example",
                1,
                200,
                b"page",
                stored_digest,
                stored_headers,
            )
        )
        records.append(
            make_record(
                str(i), f"{i}.example", 2, 304, None, revisit_digest, revisit_headers
            )
        )
    resolved_rows = (
        resolve_revisits(table(spark, RECORD_SCHEMA, records))
        .orderBy("record_id")
        .collect()
    )
    assert [row.resolution for row in resolved_rows] == [case[-1] for case in cases]
    assert all(
        (row.payload is None) == (row.resolution != "resolved") for row in resolved_rows
    )


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        ("Content-Length", "4"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("X-Hop", "old"),
        ("Age", "1"),
        ("ETag", '"1"'),
    ]
    ignored_headers = [
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "new"),
        (None, "x"),
        ("Age", None),
        None,
    ]
    revisit_headers = [
        ("vary", "c"),
        *ignored_headers,
        ("ETag", '"1"'),
        ("Link", "p"),
        ("Link", "q"),
    ]
    records = [
        make_record("a", "a.example", 1, 200, b"page", None, stored_headers),
        make_record("b", "a.example", 2, 304, headers=revisit_headers),
    ]
    (row,) = resolve_revisits(table(spark, RECORD_SCHEMA, records)).collect()
    unchanged_headers = [stored_headers[0], *stored_headers[3:5]]
    updated_headers = [revisit_headers[0], *revisit_headers[-3:]]
    assert (row.http_status, row.http_headers) == (
        200,
        unchanged_headers + updated_headers,
    )


def test_url_spanning_many_range_partitions_matches_brute_force(spark):
    rng = Random(1)
    events = [
        (
            f"{i:04}",
            rng.choice("aaab"),
            rng.randrange(300),
            200 if i % 250 == 0 else 304,
        )
        for i in range(1_500)
    ]
    responses = [
        (minute, record_id, host)
        for record_id, host, minute, status in events
        if status == 200
    ]
    expected = [
        (
            record_id,
            max(
                (
                    response
                    for response in responses
                    if response[2] == host and response[0] < minute
                ),
                default=(0, None),
            )[1],
        )
        for record_id, host, minute, status in events
        if status == 304
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        resolved_df = resolve_revisits(
            table(
                spark, RECORD_SCHEMA, [make_record(*event, b"page") for event in events]
            )
        )
        assert_same_rows(resolved_df.select("record_id", "original_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(table(spark, RECORD_SCHEMA, [])).collect() == []
