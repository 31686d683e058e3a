"""Append staged records to the history table and compact it.

The three append modes differ in how they handle invalid or duplicate input.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bytetally.functions.times import utc_date
from bytetally.operators.history import count_copies, find_records_to_append
from bytetally.operators.skew import materialize_for_join
from bytetally.operators.validation import (
    filter_invalid_records,
    build_rejected_rows_report,
    require_valid,
    filter_valid_records,
)
from bytetally.sources.days import Day, collect_distinct_days
from bytetally.sources.scratch import write_report
from bytetally.sources.snapshot_table import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchAppendResult:
    """The number of rows inserted, and the error report for the invalid rows of all rejected batches."""

    inserted: int
    rejected: DataFrame


def quarantine_invalid(records: DataFrame, report_dir: str) -> DataFrame:
    """Quarantine individual invalid records with their errors, and return the valid records."""
    write_report(filter_invalid_records(records), f"{report_dir}/quarantine")
    return filter_valid_records(records)


def report_rejected_rows(staged: DataFrame, report_dir: str) -> DataFrame:
    """Write the insert error report and return the persisted rows."""
    return write_report(
        build_rejected_rows_report(staged), f"{report_dir}/rejected_rows"
    )


def append_or_raise(records: DataFrame, table: SnapshotTable) -> int:
    """Append all records. If any record is invalid, raise its first validation error and write nothing."""
    table.require()
    return table.append(require_valid(records))


def append_batches(
    staged: DataFrame, table: SnapshotTable, report_dir: str
) -> BatchAppendResult:
    """Append every batch that has no invalid records, and report the rejected ones. Rows are not deduplicated."""
    table.require()
    rejected_rows = report_rejected_rows(staged, report_dir)
    rejected_batch_ids = materialize_for_join(
        rejected_rows.select("batch_id").distinct()
    )
    inserted = table.append(staged.join(rejected_batch_ids, "batch_id", "left_anti"))
    log.info(
        "inserted %d rows into %s; refused batches are in %s/rejected_rows",
        inserted,
        table.name,
        report_dir,
    )
    return BatchAppendResult(inserted, rejected_rows)


def append_new_snapshots(
    batches: DataFrame, table: SnapshotTable, report_dir: str
) -> DataFrame:
    """Append and return only the row occurrences missing from the table. Only days in the batches are scanned.

    The operation is idempotent: missing rows are computed from the table itself, so a rerun completes an
    interrupted run and is otherwise a no-op.
    """
    table.require()
    table.finish_rewrite()
    history = table.scan_counted(
        collect_distinct_days(batches, utc_date("observed_at"))
    )
    new_records = write_report(
        find_records_to_append(batches, history), f"{report_dir}/appended"
    )
    log.info("inserted %d missing rows into %s", table.append(new_records), table.name)
    return new_records


def compact(table: SnapshotTable, days: Iterable[Day] | None = None) -> None:
    """Rewrite daily partitions of the history without exact duplicates, in as few files as their size allows.

    ``scan_counted`` still reports each row's original occurrence count. Like an append, compaction requires
    exclusive access to the table. It is safe to interrupt at any point and rerun.
    """
    table.rewrite_days(count_copies, days)
    log.info(
        "compacted %s; the replaced files are in %s/_replaced",
        table.name,
        table.location(),
    )
