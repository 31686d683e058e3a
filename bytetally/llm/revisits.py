"""Resolve the "not modified" revisit records of a web archive to their original responses.

A crawler that receives HTTP 304 stores a WARC ``revisit`` record without a payload. The payload comes from the
latest earlier full response for the same URL, provided that the validators match (RFC 9111, 4.3.4). The
headers come from that response too, updated with those of the 304 (RFC 9111, 3.2).

Payloads are excluded from the as-of join. They are shuffled only once, in the join that fetches them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    get,
    last,
    lit,
    lower,
    split,
    struct,
    to_json,
    transform,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from bytetally.llm.frames import bind_once, materialize_with_ranges
from bytetally.llm.urls import canonical_url
from bytetally.operators.skew import materialize_for_join
from bytetally.sources.scratch import materialize

RECORD_SCHEMA = """
    record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,
    payload_digest string, http_status int, http_headers array<struct<name string, value string>>, payload binary
"""

# Headers that a 304 must not update: hop-by-hop headers, and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def _header_name(header: Column) -> Column:
    return lower(trim(header["name"]))


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _header_name(header) == name)["value"]


def _first_header_value(headers: Column, name: str) -> Column:
    value = trim(get(_header_values(headers, name), 0))
    return when(value != "", value)


def _validators_match(revisit: Column, original: Column) -> Column:
    """The verdict of the strongest validator that both records have: ETag, Last-Modified or digest. Else null."""
    header_lists = (revisit["http_headers"], original["http_headers"])
    etag, stored_etag = (
        _first_header_value(headers, "etag") for headers in header_lists
    )
    last_modified, stored_last_modified = (
        _first_header_value(headers, "last-modified") for headers in header_lists
    )
    # A weak ETag validates the equivalent stored strong ETag, but a strong ETag does not validate a stored weak one.
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return coalesce(
        etags_match,
        last_modified == stored_last_modified,
        revisit["payload_digest"] == original["payload_digest"],
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that the 304 does not override, then its permitted updates, preserving order."""
    stored_headers, revisit_headers = (
        coalesce(headers, array()) for headers in (stored_headers, revisit_headers)
    )
    hop_by_hop = split(
        lower(array_join(_header_values(revisit_headers, "connection"), ",")), r"[\s,]+"
    )
    excluded_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop)
    updates = F.filter(
        revisit_headers,
        lambda header: header["value"].isNotNull()
        & ~array_contains(excluded_names, _header_name(header)),
    )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda header: ~array_contains(
                transform(updates, _header_name), _header_name(header)
            ),
        )
        return concat(unchanged, updates)

    return bind_once(updates, apply_updates)


def _record_key() -> Column:
    """Build a key that distinguishes records with a null or reused id, and is equal for duplicates of a record."""
    content = to_json(
        struct("target_uri", unix_micros("warc_date"), "payload_digest", "http_headers")
    )
    return struct("record_id", xxhash64(content).alias("content_hash"))


def _with_latest_response(events: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest preceding ``response`` for the same ``url``.

    The timeline is range-partitioned, so a skewed URL with many captures is spread across tasks. Each range
    is seeded with the latest response from the preceding ranges.
    """
    sort_cols = ("warc_date", "is_response", "key")
    timeline = materialize_with_ranges(events, "url", *sort_cols).withColumn(
        "response", when(col("is_response"), struct("warc_date", "key"))
    )
    preceding_ranges = (
        Window.partitionBy("url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_range = timeline.groupBy("url", "range").agg(
        F.max("response").alias("response")
    )
    carry_forward = latest_per_range.select(
        "url", "range", F.max("response").over(preceding_ranges).alias("carried")
    ).dropna()

    running_window = (
        Window.partitionBy("url", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_response = coalesce(
        last("response", ignorenulls=True).over(running_window), "carried"
    )
    return (
        timeline.join(carry_forward, ["url", "range"], "left")
        .withColumn("response", latest_response)
        .filter("NOT is_response")
    )


def _deduplicate_responses(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one response per ``key``. Deduplication shuffles only responses whose key is repeated in ``keys``."""
    original = struct("warc_date", "payload_digest", "http_headers", "payload")
    keyed = responses.select(_record_key().alias("key"), original.alias("original"))
    duplicate_keys = materialize_for_join(
        keys.groupBy("key").count().filter("count > 1").select("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(desc("original.payload"))
    )
    deduplicated = (
        keyed.join(duplicate_keys, "key", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )
    return keyed.join(duplicate_keys, "key", "left_anti").union(deduplicated)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the columns of ``RECORD_SCHEMA``.

    Each row has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``, the
    ``original_id`` and ``original_date`` of the latest strictly earlier status-200 response with a payload,
    and a ``resolution``: ``resolved``, ``validator_mismatch``, ``no_validator`` or ``no_original``.
    Only resolved rows have ``http_status``, the merged ``http_headers`` and the full ``payload``.

    Records without a URL or date are never matched, as revisit or as original. Timestamp ties between
    responses resolve to the greatest id. Duplicate responses count once, while duplicate revisits each
    produce a row. Null header lists are treated as empty, and headers without a name are dropped.
    Other columns are ignored. Empty input returns no rows.
    """
    warc_type = lower("warc_type")
    status = col("http_status")
    is_full_response = (
        (warc_type == "response")
        & (status == 200)
        & col("payload").isNotNull()
        & col("warc_date").isNotNull()
    )
    is_not_modified = (warc_type == "revisit") & (
        col("profile").endswith("/server-not-modified") | (status == 304)
    )
    events = records.filter(is_full_response | is_not_modified).select(
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        (warc_type == "response").alias("is_response"),
        _record_key().alias("key"),
        when(
            is_not_modified, struct("target_uri", "payload_digest", "http_headers")
        ).alias("revisit"),
    )
    events = materialize(events)
    timeline = _with_latest_response(
        events.filter("url IS NOT NULL OR NOT is_response")
    )
    # Materialize the revisits so that the join has a plan shape in which AQE can split a skewed original's key.
    revisits = materialize(
        timeline.select("key.record_id", "url", "warc_date", "revisit", "response.key")
    )
    joined = revisits.join(
        _deduplicate_responses(
            records.filter(is_full_response), events.filter("is_response")
        ),
        "key",
        "left",
    )

    revisit = col("revisit")
    original = col("original")
    is_match = col("agreed")
    resolution = (
        when(original.isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
    )
    return joined.withColumn("agreed", _validators_match(revisit, original)).select(
        "record_id",
        "revisit.target_uri",
        col("url").alias("canonical_url"),
        "warc_date",
        resolution.otherwise("no_validator").alias("resolution"),
        col("key.record_id").alias("original_id"),
        original["warc_date"].alias("original_date"),
        when(is_match, 200).alias("http_status"),
        when(
            is_match, merge_headers(original["http_headers"], revisit["http_headers"])
        ).alias("http_headers"),
        when(is_match, original["payload"]).alias("payload"),
    )
