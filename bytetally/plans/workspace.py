"""Working directory for the tables and reports that a plan writes."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from bytetally.sources.scratch import new_scratch_path
from bytetally.sources.snapshot_table import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    SnapshotTable,
)

log = logging.getLogger(__name__)


class Workspace:
    """A directory of tables and reports. Defaults to a new directory under the scratch root.

    Unless ``database`` is given, each directory gets its own database, so workspaces never share a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = (work_dir or new_scratch_path(spark, "work")).rstrip("/")
        self.database = (
            database
            or f"{DEFAULT_DATABASE}_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        self.reports = self.path("reports")
        log.info("tables and reports are kept in %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.folder}/{name}"

    def snapshot_table(
        self, history_df: DataFrame | None = None, table_name: str = DEFAULT_TABLE
    ) -> SnapshotTable:
        """Create the workspace's snapshot table if needed and idempotently load ``history_df``, if given."""
        table = SnapshotTable(self.spark, self.database, table_name).create(self.folder)
        if history_df is not None:
            table.append_once(history_df, "starting_history")
        return table
