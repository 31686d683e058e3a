"""Builders for small input tables. All names, sizes and prices in the tests are synthetic."""

import itertools
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bytetally.schemas import SIZE_METRIC
from bytetally.sources.inputs import InputSource

GIB = float(2**30)
NAN = float("nan")
HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)

_id_counter = itertools.count(1)


def parse_utc(value: str | datetime | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC datetime. Other values are returned unchanged."""
    return (
        datetime.fromisoformat(value).replace(tzinfo=UTC)
        if isinstance(value, str)
        else value
    )


def day(text: str) -> date:
    return date.fromisoformat(text)


def to_arrow_table(source: InputSource, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(source.schema))
    )


def make_input_df(
    spark: SparkSession, source: InputSource, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the input source's declared schema."""
    return spark.createDataFrame(
        to_arrow_table(source, rows), StructType.fromDDL(source.schema)
    )


def append_input_rows(
    data_dir: Path, source: InputSource, rows: Iterable[dict]
) -> None:
    """Append rows to an input table under ``data_dir`` as a single new Parquet file."""
    table_dir = Path(source.path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(source, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{next(_id_counter)}.parquet")


def snapshot(
    when,
    gib=1.0,
    bucket="b",
    project="p",
    region="north1",
    storage_class="REGIONAL",
    **others,
) -> dict:
    return {
        "observed_at": parse_utc(when),
        "region": region,
        "gcp_project": project,
        "bucket_name": bucket,
        "storage_class": storage_class,
        "total_bytes": None if gib is None else gib * GIB,
    } | others


def make_daily_snapshots(
    first_day: str, sizes: Iterable[float | None], **snapshot_kwargs
) -> list[dict]:
    """Build one snapshot per day from sizes in GiB; ``None`` skips a day."""
    return [
        snapshot(parse_utc(first_day) + i * ONE_DAY, gib, **snapshot_kwargs)
        for i, gib in enumerate(sizes)
        if gib is not None
    ]


def staged(record: dict, batch=1, record_id=None) -> dict:
    return {
        "record_id": record_id or next(_id_counter),
        "batch_id": batch,
        "staged_at": parse_utc("2025-05-01"),
    } | record


def sku(
    description,
    regions=("north1",),
    tiers=(0.02,),
    export="2025-01-01",
    service="Cloud Storage",
    unit="GIBIBYTE_MONTH",
    sku_id=None,
) -> dict:
    """Build a pricing row. Each tier is either a price or a ``(start_usage_amount, price)`` tuple."""

    def make_tier(index, rate):
        start, usd = rate if isinstance(rate, tuple) else (100.0 * index, rate)
        return {"start_usage_amount": start, "usd_amount": usd}

    return {
        "export_time": parse_utc(export),
        "service": {"description": service},
        "sku": {"id": sku_id, "description": description},
        "geo_taxonomy": {"regions": None if regions is None else list(regions)},
        "list_price": {
            "tiered_rates": (
                None
                if tiers is None
                else [make_tier(*pair) for pair in enumerate(tiers)]
            )
        },
        "pricing_unit": unit,
    }


def point(when, size=1.0, nanos=0, objects=None) -> dict:
    seconds = None if when is None else int(parse_utc(when).timestamp())
    return {
        "interval": {"end_time": {"seconds": seconds, "nanos": nanos}},
        "value": {"double_value": size, "int64_value": objects},
    }


def labels(
    bucket="b",
    project="p",
    region="north1",
    storage_class="REGIONAL",
    storage_type="live",
    metric=SIZE_METRIC,
) -> dict:
    """Build the ``metric`` and ``resource`` fields of a time series."""
    return {
        "metric": {
            "type": metric,
            "labels": {"storage_class": storage_class, "storage_type": storage_type},
        },
        "resource": {
            "type": "bucket",
            "labels": {
                "project_id": project,
                "bucket_name": bucket,
                "location": region,
            },
        },
    }


def series(as_of, points, poll_project="p", **label_values) -> dict:
    poll_fields = {
        "series_id": next(_id_counter),
        "poll_project": poll_project,
        "as_of": parse_utc(as_of),
    }
    return (
        poll_fields
        | labels(**{"project": poll_project} | label_values)
        | {"points": points}
    )


def delivery(measurement: dict | None, received="2025-05-01", **label_values) -> dict:
    return {
        "delivery_id": next(_id_counter),
        "received_at": parse_utc(received),
        "point": measurement,
    } | labels(**label_values)


def page(body, as_of, poll_project="p", token=None) -> dict:
    return {
        "page_id": next(_id_counter),
        "poll_project": poll_project,
        "as_of": parse_utc(as_of),
        "page_token": token,
        "body": body,
    }


def attempt(
    scheduled, exit_code=0, project="p", number=0, started=None, error=None
) -> dict:
    started_at = parse_utc(started or scheduled)
    return {
        "attempt_id": next(_id_counter),
        "gcp_project": project,
        "scheduled_at": parse_utc(scheduled),
        "started_by": "schedule",
        "task_index": 0,
        "attempt": number,
        "started_at": started_at,
        "finished_at": None if exit_code is None else started_at + timedelta(minutes=1),
        "exit_code": exit_code,
        "error_message": error,
    }


def bill_line(
    usage_day: str,
    usd: float,
    project="p",
    bucket=None,
    sku_id="S1",
    unit="GIBIBYTE_MONTH",
    exported="2025-05-01",
) -> dict:
    return {
        "line_id": next(_id_counter),
        "export_time": parse_utc(exported),
        "usage_date": day(usage_day),
        "gcp_project": project,
        "bucket_name": bucket,
        "sku_id": sku_id,
        "pricing_unit": unit,
        "cost_micros": round(usd * 1_000_000),
    }


def budget(usd: float | None, set_at, month="2025-04-01", project="p") -> dict:
    scope = {"gcp_project": project, "budget_month": day(month)}
    return {
        "budget_id": next(_id_counter),
        "set_at": parse_utc(set_at),
        "amount_usd": usd,
    } | scope


def activity(
    when: str, read_gib=0, deleted_gib=0, age=None, objects=0, **snapshot_kwargs
) -> dict:
    bytes_read, bytes_deleted = (
        None if gib is None else int(gib * GIB) for gib in (read_gib, deleted_gib)
    )
    metrics = {
        "bytes_read": bytes_read,
        "bytes_deleted": bytes_deleted,
        "deleted_age_days": age,
        "object_count": objects,
    }
    return (
        snapshot(when, **snapshot_kwargs)
        | {"activity_id": next(_id_counter), "activity_date": day(when)}
        | metrics
    )
