"""Explicit schemas and key columns for the input tables."""

SIZE_METRIC = "storage.example/storage/v2/total_bytes"
COUNT_METRIC = "storage.example/storage/v2/total_count"

DAY_COLUMN = "observation_date"
PRICE_COLUMN = "usd_per_gibibyte_per_month"

# Another project can reuse the name of a deleted bucket, so the project is part of the key.
BUCKET_KEY = ("gcp_project", "bucket_name")
PRICE_KEY = ("region", "storage_class")
# Usage is tracked per bucket, region and storage class.
USAGE_KEY = (*BUCKET_KEY, *PRICE_KEY)
# A series further splits usage by storage type: live, noncurrent or soft-deleted.
SERIES_KEY = (*USAGE_KEY, "storage_type")
# A poll is one request to the monitoring service; a run is one scheduled or manual collector execution.
POLL_KEY = ("poll_project", "as_of")
RUN_KEY = ("gcp_project", "scheduled_at")

SNAPSHOT_COLUMNS = (
    "observed_at",
    "region",
    "gcp_project",
    "bucket_name",
    "storage_class",
    "total_bytes",
)

SNAPSHOTS_SCHEMA = """
    observed_at TIMESTAMP, region STRING, gcp_project STRING,
    bucket_name STRING, storage_class STRING, total_bytes DOUBLE
"""

SERIES_LABELS_SCHEMA = ", ".join(f"{name} STRING" for name in SERIES_KEY)

STAGED_RECORDS_SCHEMA = (
    f"record_id BIGINT, batch_id BIGINT, staged_at TIMESTAMP, {SNAPSHOTS_SCHEMA}"
)

PRICING_EXPORT_SCHEMA = """
    export_time TIMESTAMP,
    service STRUCT<description: STRING>,
    sku STRUCT<id: STRING, description: STRING>,
    geo_taxonomy STRUCT<regions: ARRAY<STRING>>,
    list_price STRUCT<tiered_rates: ARRAY<STRUCT<start_usage_amount: DOUBLE, usd_amount: DOUBLE>>>,
    pricing_unit STRING
"""

_LABELED_STRUCT = "STRUCT<type: STRING, labels: MAP<STRING, STRING>>"

_POINT_STRUCT = """STRUCT<
    `interval`: STRUCT<end_time: STRUCT<seconds: BIGINT, nanos: INT>>,
    value: STRUCT<double_value: DOUBLE, int64_value: BIGINT>
>"""


def time_series_schema(text: str = "STRING") -> str:
    """Return the schema of a response page's time series, using SQL type ``text`` for types and label values."""
    labeled_struct = f"STRUCT<type: {text}, labels: MAP<STRING, {text}>>"
    return f"STRUCT<metric: {labeled_struct}, resource: {labeled_struct}, points: ARRAY<{_POINT_STRUCT}>>"


TIME_SERIES_SCHEMA = time_series_schema()

METRIC_SERIES_SCHEMA = f"""
    series_id BIGINT, poll_project STRING, as_of TIMESTAMP,
    metric {_LABELED_STRUCT}, resource {_LABELED_STRUCT}, points ARRAY<{_POINT_STRUCT}>
"""

METRIC_POINTS_SCHEMA = f"""
    delivery_id BIGINT, received_at TIMESTAMP, metric {_LABELED_STRUCT}, resource {_LABELED_STRUCT}, point {_POINT_STRUCT}
"""

RESPONSE_PAGES_SCHEMA = "page_id BIGINT, poll_project STRING, as_of TIMESTAMP, page_token STRING, body STRING"

COLLECTOR_ATTEMPTS_SCHEMA = """
    attempt_id BIGINT, gcp_project STRING, scheduled_at TIMESTAMP, started_by STRING, task_index INT,
    attempt INT, started_at TIMESTAMP, finished_at TIMESTAMP, exit_code INT, error_message STRING
"""

BILLING_LINES_SCHEMA = """
    line_id BIGINT, export_time TIMESTAMP, usage_date DATE, gcp_project STRING, bucket_name STRING,
    sku_id STRING, pricing_unit STRING, cost_micros BIGINT
"""

PROJECT_BUDGETS_SCHEMA = "budget_id BIGINT, gcp_project STRING, budget_month DATE, set_at TIMESTAMP, amount_usd DOUBLE"

BUCKET_ACTIVITY_SCHEMA = """
    activity_id BIGINT, activity_date DATE, region STRING, gcp_project STRING, bucket_name STRING,
    storage_class STRING, bytes_read BIGINT, bytes_deleted BIGINT, deleted_age_days INT, object_count BIGINT
"""
