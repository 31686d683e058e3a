"""Validate polled series and append them as snapshots. Each poll is written in full or not at all."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from bytetally.functions.choices import first_match
from bytetally.functions.metrics import LOOKBACK
from bytetally.operators.pages import validate_pages
from bytetally.operators.polls import (
    get_accepted_records,
    validate_series,
    failed_polls,
    summarize_polls,
)
from bytetally.operators.skew import materialize_for_join
from bytetally.schemas import POLL_KEY, SIZE_METRIC
from bytetally.sources.scratch import materialize, write_report
from bytetally.sources.snapshot_table import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    SnapshotTable,
)

log = logging.getLogger(__name__)

ALL_PROJECTS = "*"


@dataclass(frozen=True)
class CollectionResult:
    """Result of a collector run. ``polls`` is the persisted summary, with one row per poll."""

    polls: DataFrame
    retrieved: int
    inserted: int
    failed: int

    @property
    def exit_code(self) -> int:
        """Exit code for the scheduler: 1 if any poll failed, otherwise 0."""
        return 1 if self.failed else 0

    def failed_polls(self) -> DataFrame:
        """Return the failed polls, each with its first error. No records were written for them."""
        return failed_polls(self.polls)


def _collect(
    validated_df: DataFrame,
    summary_df: DataFrame,
    table: SnapshotTable,
    report_dir: str,
) -> CollectionResult:
    metrics = Observation()
    observed_df = summary_df.observe(
        metrics,
        F.sum("record_count").alias("retrieved"),
        count("first_error").alias("failed"),
    )
    polls_df = write_report(observed_df, f"{report_dir}/polls")
    retrieved_count = metrics.get["retrieved"] or 0
    failed_count = metrics.get["failed"]
    log.info("retrieved %d records", retrieved_count)
    if failed_count:
        log.warning(
            "%d polls failed and write nothing; their errors are in %s/polls",
            failed_count,
            report_dir,
        )
    inserted_count = table.append(get_accepted_records(validated_df, polls_df))
    log.info("inserted %d rows into %s", inserted_count, table.name)
    return CollectionResult(polls_df, retrieved_count, inserted_count, failed_count)


def collect_series(
    series_df: DataFrame,
    table: SnapshotTable,
    report_dir: str,
    metric_type: str = SIZE_METRIC,
) -> CollectionResult:
    """Validate every poll in ``series_df``, then append the records from the polls that have no errors."""
    table.require()
    # Validation and writing are separate passes. Materialize so the nested series are decoded only once.
    validated_df = materialize(validate_series(series_df, metric_type))
    return _collect(validated_df, summarize_polls(validated_df), table, report_dir)


def collect_pages(
    pages_df: DataFrame,
    table: SnapshotTable,
    report_dir: str,
    metric_type: str = SIZE_METRIC,
) -> CollectionResult:
    """Collect from raw response pages. An unreadable page is quarantined and fails its poll."""
    table.require()
    # Materialize because parsing is expensive and three downstream steps reuse the result.
    validated_df = materialize(validate_pages(pages_df, metric_type))
    unreadable_df = validated_df.filter(~col("is_readable")).select(
        "page_id", *POLL_KEY, "body"
    )
    write_report(unreadable_df, f"{report_dir}/unreadable_pages")
    return _collect(
        validated_df,
        summarize_polls(validated_df, order=["page_id", "position"]),
        table,
        report_dir,
    )


@dataclass(frozen=True)
class RunSettings:
    """Settings for a scheduled run, validated on construction before any data is read.

    ``projects`` lists project IDs, or ``ALL_PROJECTS``. The latest poll for each project is collected. If
    ``poll_time`` is set, only the 24 hours up to it are considered, so a missing poll never causes a stale one
    to be ingested again.
    """

    projects: Sequence[str]
    poll_time: datetime | None = None
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE
    metric_type: str = SIZE_METRIC
    attempt: int = 0

    def __post_init__(self) -> None:
        if not self.projects or isinstance(self.projects, str):
            raise ValueError("projects must be a list of at least one project")
        if any(project is None or not project.strip() for project in self.projects):
            raise ValueError("a project must not be null or blank")
        if self.poll_time is not None and self.poll_time.tzinfo is None:
            raise ValueError("poll_time must have a time zone")


@dataclass(frozen=True)
class RunResult:
    """Per-project outcomes and the exit code for the scheduler: 1 if any project failed, otherwise 0."""

    outcomes: DataFrame
    exit_code: int


def _select_polls(series_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Select the latest poll per project. An explicitly requested project with no polls gets a null ``as_of``."""
    polls_df = series_df.select(*POLL_KEY)
    if ALL_PROJECTS not in settings.projects:
        requested_df = series_df.sparkSession.range(1).select(
            explode(lit(list(settings.projects))).alias("poll_project")
        )
        polls_df = polls_df.unionByName(requested_df, allowMissingColumns=True)
    return polls_df.groupBy("poll_project").agg(F.max("as_of").alias("as_of"))


def run_daily_collection(
    series_df: DataFrame, settings: RunSettings, report_dir: str
) -> RunResult:
    """Ingest one poll per project into an existing snapshot table. This is the entry point for scheduled runs.

    A failed project writes nothing and does not affect the others, so it can be retried independently.
    """
    table = SnapshotTable(series_df.sparkSession, settings.database, settings.table)
    log.info(
        "attempt %d: collecting %s into %s",
        settings.attempt,
        ", ".join(settings.projects),
        table.name,
    )
    table.require()
    if ALL_PROJECTS not in settings.projects:
        series_df = series_df.filter(col("poll_project").isin(*settings.projects))
    if settings.poll_time is not None:
        as_of = col("as_of")
        poll_time = settings.poll_time
        series_df = series_df.filter(
            (as_of > poll_time - LOOKBACK) & (as_of <= poll_time)
        )

    polls_df = materialize_for_join(_select_polls(series_df, settings))
    result = collect_series(
        series_df.join(polls_df, list(POLL_KEY), "left_semi"),
        table,
        report_dir,
        settings.metric_type,
    )

    missing_polls_df = polls_df.filter(col("as_of").isNull())
    has_failed = col("first_error").isNotNull()
    outcomes_df = result.polls.unionByName(
        missing_polls_df, allowMissingColumns=True
    ).select(
        *POLL_KEY,
        first_match(
            [(has_failed, "failed"), (col("inserted_count") > 0, "written")], "empty"
        ).alias("outcome"),
        has_failed.cast("int").alias("exit_code"),
        coalesce("inserted_count", lit(0)).alias("rows_appended"),
    )
    if result.failed:
        log.error("attempt %d failed for %d projects", settings.attempt, result.failed)
    return RunResult(outcomes_df, result.exit_code)
