"""Backfill and recovery jobs. The point feed retains the data that missed or failed runs never wrote."""

import logging
from datetime import time

from pyspark.sql import DataFrame, SparkSession

from bytetally.functions.times import utc_date
from bytetally.jobs.merge import merge_into
from bytetally.jobs.writer import quarantine_invalid
from bytetally.operators.lookback import get_latest_readings_for_runs
from bytetally.operators.points import (
    get_latest_size,
    replay_schedule,
    decode_size_deliveries,
)
from bytetally.operators.runs import get_failed_runs
from bytetally.operators.skew import materialize_for_join
from bytetally.schemas import (
    DAY_COLUMN,
    USAGE_KEY,
    RUN_KEY,
    SERIES_KEY,
    SERIES_LABELS_SCHEMA,
    SIZE_METRIC,
)
from bytetally.sources.days import collect_distinct_days, build_day_filter
from bytetally.sources.scratch import materialize, write_report
from bytetally.sources.snapshot_table import SnapshotTable
from bytetally.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

DAILY_RUN_TIME = time(2, 0)


def backfill(
    points_df: DataFrame,
    table: SnapshotTable,
    report_dir: str,
    run_time: time = DAILY_RUN_TIME,
    metric_type: str = SIZE_METRIC,
) -> DataFrame:
    """Replay the daily schedule and append records for the (usage key, day) pairs missing from the history.

    Returns the appended rows. Existing rows are never modified, and reruns are idempotent.
    """
    table.require()
    replayed_df = materialize(
        replay_schedule(points_df, run_time, metric_type).withColumn(
            DAY_COLUMN, utc_date("observed_at")
        )
    )
    valid_df = quarantine_invalid(replayed_df, report_dir)
    existing_keys_df = (
        table.scan()
        .filter(build_day_filter(collect_distinct_days(valid_df)))
        .select(*USAGE_KEY, DAY_COLUMN)
        .distinct()
    )
    missing_df = valid_df.join(
        materialize_for_join(existing_keys_df), [*USAGE_KEY, DAY_COLUMN], "left_anti"
    )
    backfilled_df = write_report(missing_df, f"{report_dir}/backfilled")
    log.info("backfilled %d rows into %s", table.append(backfilled_df), table.name)
    return backfilled_df


def recovered_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of readings recovered for failed runs, partitioned by UTC run date."""
    schema = f"scheduled_at TIMESTAMP, {SERIES_LABELS_SCHEMA}, observed_at TIMESTAMP, total_bytes DOUBLE, run_date DATE"
    return VersionedTable(spark, path, schema, partition_by="run_date")


def catch_up(
    attempts_df: DataFrame,
    points_df: DataFrame,
    table: VersionedTable,
    report_dir: str,
    metric_type: str = SIZE_METRIC,
) -> DataFrame:
    """Upsert the readings each failed run should have collected, and return the failed runs that have no readings.

    Rows are keyed by run and series, so reruns are idempotent and a newer late-arriving point replaces the older one.
    """
    failed_runs_df = materialize(get_failed_runs(attempts_df))

    def keep_latest(df: DataFrame) -> DataFrame:
        return get_latest_size(df, ["scheduled_at", *SERIES_KEY, "run_date"])

    readings_df = get_latest_readings_for_runs(
        failed_runs_df, decode_size_deliveries(points_df, metric_type)
    )
    merge_into(
        table, readings_df.withColumn("run_date", utc_date("scheduled_at")), keep_latest
    )
    recovered_runs_df = table.read().select(*RUN_KEY).distinct()
    return write_report(
        failed_runs_df.join(recovered_runs_df, list(RUN_KEY), "left_anti"),
        f"{report_dir}/unrecovered_runs",
    )
