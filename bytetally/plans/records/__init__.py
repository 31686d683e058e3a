"""Plans that validate, format, append and export records."""

from pyspark.sql import DataFrame, SparkSession

from bytetally.functions.times import utc_date
from bytetally.jobs.writer import (
    append_batches,
    append_new_snapshots,
    quarantine_invalid,
    report_rejected_rows,
)
from bytetally.operators import validation
from bytetally.plans.workspace import Workspace
from bytetally.schemas import DAY_COLUMN
from bytetally.sources.inputs import HISTORY, STAGED
from bytetally.sources.json_files import read_insert_rows, write_insert_rows
from bytetally.sources.scratch import new_run_id


def validate_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each staged record's validation errors. With ``strict``, raise on an invalid record instead."""
    staged_records = STAGED.read(spark, data_dir)
    flagged_records = validation.flag_records(
        validation.require_valid(staged_records) if strict else staged_records
    )
    return flagged_records.select("record_id", "is_valid", "first_error", "errors")


def rejected_rows_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the insert error report, one line per invalid staged record, and return its lines."""
    return report_rejected_rows(
        STAGED.read(spark, data_dir), Workspace(spark, work_dir).reports
    )


def describe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid staged record as a log line."""
    return validation.format_record_log_lines(STAGED.read(spark, data_dir))


def append_record_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the staged batches with no invalid records to an empty table and return the stored rows."""
    workspace = Workspace(spark, work_dir)
    table = workspace.snapshot_table()
    append_batches(STAGED.read(spark, data_dir), table, workspace.reports)
    return table.scan()


def append_retry_safe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Idempotently append the valid staged records not yet in the history and return the inserted rows."""
    workspace = Workspace(spark, work_dir)
    table = workspace.snapshot_table(HISTORY.read(spark, data_dir))
    batches = quarantine_invalid(STAGED.read(spark, data_dir), workspace.reports)
    return append_new_snapshots(batches, table, workspace.reports).withColumn(
        DAY_COLUMN, utc_date("observed_at")
    )


def export_snapshots_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the history as JSON Lines in the warehouse insert format, then read back and return the rows."""
    export_dir = Workspace(spark, work_dir).path(f"exports/run={new_run_id()}")
    write_insert_rows(HISTORY.read(spark, data_dir), export_dir)
    return read_insert_rows(spark, export_dir)
