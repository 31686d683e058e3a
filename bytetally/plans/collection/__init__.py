"""Plans that collect snapshots from monitoring responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bytetally.jobs.collector import (
    ALL_PROJECTS,
    RunSettings,
    collect_pages,
    collect_series,
    run_daily_collection,
)
from bytetally.jobs.derived_tables import PointHistory
from bytetally.operators import points
from bytetally.operators.pages import audit_pages
from bytetally.operators.polls import validate_series, summarize_polls
from bytetally.operators.pricing import build_price_lookup
from bytetally.operators.reports import compute_daily_cost_by_bucket, price_snapshots
from bytetally.plans.status import report_status
from bytetally.plans.workspace import Workspace
from bytetally.schemas import DAY_COLUMN, SIZE_METRIC
from bytetally.sources.inputs import HISTORY, PAGES, POINTS, POLLED_SERIES, PRICING
from bytetally.sources.json_files import write_landing_pages
from bytetally.sources.scratch import write_report
from bytetally.sources.snapshot_table import DEFAULT_TABLE


def collect_snapshots(
    spark: SparkSession,
    data_dir: str,
    metric_type: str = SIZE_METRIC,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest every poll into an empty snapshot table and return the stored rows."""
    workspace = Workspace(spark, work_dir)
    table = workspace.snapshot_table()
    report_status(
        collect_series(
            POLLED_SERIES.read(spark, data_dir), table, workspace.reports, metric_type
        ).exit_code
    )
    return table.scan()


def daily_collection_run(
    spark: SparkSession,
    data_dir: str,
    projects: Sequence[str] = (ALL_PROJECTS,),
    poll_time: datetime | None = None,
    database: str | None = None,
    table: str = DEFAULT_TABLE,
    work_dir: str | None = None,
) -> DataFrame:
    """Append each project's latest poll to the history and return its outcome and the project's stored row count."""
    workspace = Workspace(spark, work_dir, database)
    settings = RunSettings(projects, poll_time, workspace.database, table)
    history_table = workspace.snapshot_table(HISTORY.read(spark, data_dir), table)
    run_result = run_daily_collection(
        POLLED_SERIES.read(spark, data_dir), settings, workspace.reports
    )
    report_status(run_result.exit_code)
    row_counts = (
        history_table.scan()
        .groupBy("gcp_project")
        .count()
        .toDF("poll_project", "rows_in_table")
    )
    return run_result.outcomes.join(row_counts, "poll_project", "left").fillna(
        {"rows_in_table": 0}
    )


def collect_from_response_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the response pages to a landing directory as JSON, ingest them, and return the stored rows."""
    workspace = Workspace(spark, work_dir)
    table = workspace.snapshot_table()
    landing_dir = workspace.path("landing")
    write_landing_pages(PAGES.read(spark, data_dir), landing_dir)
    report_status(
        collect_pages(
            PAGES.scan(spark, landing_dir, "json"), table, workspace.reports
        ).exit_code
    )
    return table.scan()


def collect_and_price(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the new polls to the history, then publish each bucket's daily cost from the snapshot table."""
    workspace = Workspace(spark, work_dir)
    table = workspace.snapshot_table(HISTORY.read(spark, data_dir))
    report_status(
        collect_series(
            POLLED_SERIES.read(spark, data_dir), table, workspace.reports
        ).exit_code
    )
    priced_snapshots = price_snapshots(
        table.scan(), build_price_lookup(PRICING.read(spark, data_dir))
    )
    return write_report(
        compute_daily_cost_by_bucket(priced_snapshots),
        f"{workspace.reports}/daily_cost_by_bucket",
    )


def poll_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poll: series fetched, records retrieved and inserted, and the error if it failed."""
    return summarize_polls(validate_series(POLLED_SERIES.read(spark, data_dir)))


def response_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all response pages of each poll are present and parseable."""
    return audit_pages(PAGES.read(spark, data_dir))


def latest_point_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point of each size series in the flat feed."""
    return points.latest_point_per_series(POINTS.read(spark, data_dir))


def flatten_series_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate points across overlapping polls, write them partitioned by day, and return the stored points."""
    point_history = PointHistory(spark, Workspace(spark, work_dir).path("points"))
    point_history.build(POLLED_SERIES.read(spark, data_dir))
    return point_history.read().drop(DAY_COLUMN)
