"""Parse raw response pages and check that each poll's pagination is complete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    format_string,
    from_json,
    get,
    lit,
    map_values,
    md5,
    nullif,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    when,
)

from bytetally.operators.costly import with_column_no_pushdown
from bytetally.operators.polls import validate_series
from bytetally.schemas import (
    POLL_KEY,
    SIZE_METRIC,
    TIME_SERIES_SCHEMA,
    time_series_schema,
)

UNREADABLE_PAGE_ERROR = "response page is unreadable"

# Parsing as STRING would coerce any JSON value to text. VARIANT preserves the type so it can be validated.
_VARIANT_SERIES_SCHEMA = time_series_schema(text="VARIANT")
_PAGE_WRAPPER_SCHEMA = f"""
    bodies ARRAY<STRUCT<as_of: VARIANT, time_series: ARRAY<{_VARIANT_SERIES_SCHEMA}>, next_page_token: VARIANT, seal: STRING>>,
    corrupt STRING
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _has_valid_string_fields(body: Column) -> Column:
    def has_valid_type_and_labels(field: Column) -> Column:
        return _is_string_or_null(field["type"]) & (
            field["labels"].isNull()
            | forall(map_values(field["labels"]), _is_string_or_null)
        )

    time_series = body["time_series"]
    all_series_valid = forall(
        time_series,
        lambda series: has_valid_type_and_labels(series["metric"])
        & has_valid_type_and_labels(series["resource"]),
    )
    return (
        _is_string_or_null(body["as_of"])
        & _is_string_or_null(body["next_page_token"])
        & (time_series.isNull() | all_series_valid)
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``is_readable`` and, for readable pages, the body's ``time_series`` and ``next_page_token``.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the body is
    wrapped in an array between two sentinels that contain its hash. The body cannot forge the sentinels,
    so it is the only element between them only if it is exactly one complete JSON value.
    """
    body_hash = md5("body")
    prefix, suffix = (
        format_string(template, body_hash)
        for template in ('{"bodies":[{"seal":"%s"},', ',{"seal":"%s"}]}')
    )
    wrapped_json = concat(prefix, "body", suffix)
    parsed = with_column_no_pushdown(
        pages,
        "frame",
        from_json(wrapped_json, _PAGE_WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS),
    ).select("*", "frame.*")
    start_sentinel, body, end_sentinel = (get("bodies", index) for index in range(3))
    has_valid_sentinels = (
        (array_size("bodies") == 3)
        & (start_sentinel["seal"] == body_hash)
        & (end_sentinel["seal"] == body_hash)
    )
    is_valid = (
        col("corrupt").isNull()
        & has_valid_sentinels
        & body.isNotNull()
        & _has_valid_string_fields(body)
    )
    is_readable = col("is_readable")
    return with_column_no_pushdown(
        parsed, "is_readable", coalesce(is_valid, lit(False))
    ).select(
        *pages.columns,
        is_readable,
        when(
            is_readable, body["time_series"].cast(f"ARRAY<{TIME_SERIES_SCHEMA}>")
        ).alias("time_series"),
        when(
            is_readable, nullif(body["next_page_token"].cast("string"), lit(""))
        ).alias("next_page_token"),
    )


def validate_pages(pages: DataFrame, metric_type: str = SIZE_METRIC) -> DataFrame:
    """Apply ``validate_series`` to the series on each page, deduplicating redelivered pages.

    An unreadable page produces one row with its raw ``body`` and an error, which fails its poll.
    Deduplication runs after parsing to avoid shuffling the raw bodies of readable pages.
    """
    parsed = parse_pages(pages).select(
        "page_id",
        *POLL_KEY,
        "is_readable",
        when(~col("is_readable"), col("body")).alias("body"),
        "time_series",
    )
    exploded = parsed.select(
        "*", posexplode_outer("time_series").alias("position", "series")
    )
    validated = validate_series(
        exploded.select("*", "series.*").drop("time_series", "series"), metric_type
    )
    error = when(col("is_readable"), col("first_error")).otherwise(
        UNREADABLE_PAGE_ERROR
    )
    is_series_or_unreadable = col("position").isNotNull() | ~col("is_readable")
    return (
        validated.filter(is_series_or_unreadable)
        .withColumn("first_error", error)
        .distinct()
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count the received, unreadable, missing and orphan (not referenced by another page) pages per poll."""
    series_count = coalesce(array_size("time_series"), lit(0)).alias("series_count")
    distinct_pages = (
        parse_pages(pages)
        .groupBy(
            "page_id",
            *POLL_KEY,
            "page_token",
            "next_page_token",
            "is_readable",
            series_count,
        )
        .agg(count("*").alias("deliveries"))
    )
    # Emit each page under both its own token and its next-page token, so both ends of a link
    # land in one small group, regardless of how many pages the poll has.
    token_rows = distinct_pages.select(
        "*", posexplode(array("page_token", "next_page_token")).alias("end", "token")
    )
    is_own_token = col("end") == 0
    token_stats = token_rows.groupBy(*POLL_KEY, "token").agg(
        count_if(is_own_token).alias("page_count"),
        F.sum(when(is_own_token, col("deliveries") - 1)).alias("repeated_deliveries"),
        count_if(is_own_token & ~col("is_readable")).alias("unreadable_pages"),
        F.sum(when(is_own_token, col("series_count"))).alias("series_count"),
        bool_or(~is_own_token).alias("is_named"),
    )
    has_token = col("token").isNotNull()
    count_cols = (
        "page_count",
        "repeated_deliveries",
        "unreadable_pages",
        "series_count",
    )
    poll_stats = token_stats.groupBy(*POLL_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count_if(has_token & (col("page_count") == 0)).alias("missing_pages"),
        F.sum(when(has_token & ~col("is_named"), col("page_count")).otherwise(0)).alias(
            "orphan_pages"
        ),
    )
    error_count = col("unreadable_pages") + col("missing_pages") + col("orphan_pages")
    return poll_stats.withColumn("is_complete", error_count == 0)
