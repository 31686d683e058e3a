"""Streaming plans. Each runs until it has processed all available input.

Without a ``work_dir``, a stream starts with no checkpoint. Reusing a ``work_dir`` resumes from its
checkpoint and processes only the input files added since the previous run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bytetally.functions.units import BYTES_PER_GIB
from bytetally.plans.cost import price_lookup
from bytetally.plans.status import report_status
from bytetally.plans.workspace import Workspace
from bytetally.sources.inputs import POINTS, POLLED_SERIES, STAGED
from bytetally.streaming.alerts import SizeJumpAlertsJob
from bytetally.streaming.collector import IncrementalCollector
from bytetally.streaming.cost import DailyCostJob, ProjectTotalsJob
from bytetally.streaming.health import CollectorHealthJob
from bytetally.streaming.readings import DeduplicateReadingsJob, MeanObjectSizeJob
from bytetally.streaming.windows import ReportingSessionsJob, SlidingSizeStatsJob


def collect_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each landed poll exactly once into a snapshot table and return the table."""
    workspace = Workspace(spark, work_dir)
    collector = IncrementalCollector(
        workspace.snapshot_table(), workspace.path("collector_stream")
    )
    snapshots_df = collector.catch_up(POLLED_SERIES.stream(spark, data_dir))
    report_status(collector.exit_code)
    return snapshots_df


def stream_collector_health(
    spark: SparkSession,
    data_dir: str,
    judged_at: datetime = datetime(2025, 5, 16, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest landed polls and report whether each project is failing, not reporting or returning no metrics."""
    workspace = Workspace(spark, work_dir)
    collector = CollectorHealthJob(
        workspace.snapshot_table(), workspace.path("collector_health_stream"), judged_at
    )
    health_df = collector.catch_up(POLLED_SERIES.stream(spark, data_dir))
    report_status(collector.exit_code)
    return health_df


def stream_clean_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once point feed to one clean size reading per series and timestamp."""
    job_dir = Workspace(spark, work_dir).path("clean_readings_stream")
    return DeduplicateReadingsJob(spark, job_dir).catch_up(
        POINTS.stream(spark, data_dir)
    )


def stream_daily_cost(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each bucket's daily cost from the stream of staged records."""
    job_dir = Workspace(spark, work_dir).path("daily_cost_stream")
    return DailyCostJob(price_lookup(spark, data_dir), job_dir).catch_up(
        STAGED.stream(spark, data_dir)
    )


def stream_project_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each project's current storage and monthly rate from the latest readings."""
    job_dir = Workspace(spark, work_dir).path("project_totals_stream")
    return ProjectTotalsJob(price_lookup(spark, data_dir), job_dir).catch_up(
        POINTS.stream(spark, data_dir)
    )


def stream_sliding_size_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate point counts, late point counts and sizes per region and class over 24-hour sliding windows."""
    job_dir = Workspace(spark, work_dir).path("sliding_size_stats_stream")
    return SlidingSizeStatsJob(spark, job_dir).catch_up(POINTS.stream(spark, data_dir))


def stream_size_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    min_bytes: float = BYTES_PER_GIB,
    min_share: float = 0.5,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the active alerts for series whose size rose or fell sharply between consecutive readings."""
    job_dir = Workspace(spark, work_dir).path("size_jump_alerts_stream")
    return SizeJumpAlertsJob(spark, job_dir, min_bytes, min_share).catch_up(
        POINTS.stream(spark, data_dir)
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each bucket's readings to expose reporting gaps longer than the lookback window."""
    job_dir = Workspace(spark, work_dir).path("reporting_sessions_stream")
    return ReportingSessionsJob(spark, job_dir).catch_up(POINTS.stream(spark, data_dir))


def stream_mean_object_size(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each size reading to the object count with the same timestamp and compute the mean object size."""
    job_dir = Workspace(spark, work_dir).path("mean_object_size_stream")
    return MeanObjectSizeJob(spark, job_dir).catch_up(POINTS.stream(spark, data_dir))
