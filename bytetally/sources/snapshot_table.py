"""The snapshot history: an append-only catalog table, partitioned by UTC day, with no primary key or TTL."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from bytetally.functions.times import utc_date
from bytetally.schemas import DAY_COLUMN, SNAPSHOT_COLUMNS, SNAPSHOTS_SCHEMA
from bytetally.sources.days import (
    Day,
    cluster_by_day,
    build_day_filter,
    partition_day,
    partition_name,
)
from bytetally.sources.files import Folder, parallel_for_each
from bytetally.sources.scratch import new_run_id, write_if_absent

DEFAULT_DATABASE = "storage_costs"
DEFAULT_TABLE = "bucket_snapshots"

_REWRITE = "_rewrite"
_OLD_FILES = "_old_files"
_REPLACED = "_replaced"
_TABLE_DDL = """(
    observed_at      TIMESTAMP COMMENT 'When the size was measured',
    region           STRING    COMMENT 'Region or multi-region that holds the bucket',
    gcp_project      STRING    COMMENT 'Project that the bucket belongs to',
    bucket_name      STRING    COMMENT 'The bucket, unique within its project',
    storage_class    STRING    COMMENT 'Class of the measured bytes, as monitoring names it',
    total_bytes      DOUBLE    COMMENT 'Bytes that the bucket holds in this class',
    observation_date DATE      COMMENT 'UTC day of observed_at'
)
USING parquet
PARTITIONED BY (observation_date)
COMMENT 'Size history of storage buckets, one row per collected series. Rows never expire.'
"""


class MissingTableError(LookupError):
    """Raised when the snapshot table does not exist."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location_clause(directory: Folder | None) -> str:
    return (
        ""
        if directory is None
        else "LOCATION '"
        + directory.path.replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _prepare_for_write(df: DataFrame) -> DataFrame:
    return cluster_by_day(
        df.select(*SNAPSHOT_COLUMNS, utc_date("observed_at").alias(DAY_COLUMN))
    )


def _list_existing_partitions(
    table_dir: Folder, days: Iterable[Day] | None
) -> list[str]:
    if days is None:
        return table_dir.names()
    return sorted(
        filter(table_dir.exists, {partition_name(DAY_COLUMN, day) for day in days})
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A snapshot table in the session catalog. Plain Parquet does not support concurrent writers."""

    spark: SparkSession
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE

    @property
    def name(self) -> str:
        """The qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def require(self) -> None:
        """Raise if the table does not exist. Writers never create it, so a mistyped name fails fast."""
        if not self.exists():
            raise MissingTableError(
                f"table {self.database}.{self.table} does not exist; set it up first"
            )

    def create(self, location: str | None = None) -> "SnapshotTable":
        """Create the database and the table if they do not exist.

        ``location`` is the database directory; the table is stored in a subdirectory named after it.
        Existing partitions are registered, so a new catalog can pick up an existing history.
        """
        if self.exists():
            return self
        database_dir = table_dir = None
        if location is not None:
            database_dir = Folder(self.spark, location)
            table_dir = Folder(self.spark, f"{location}/{self.table}")
            table_dir.create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} {_location_clause(database_dir)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {_TABLE_DDL} {_location_clause(table_dir)}"
        )
        self.spark.catalog.recoverPartitions(self.name)
        return self

    def location(self) -> str:
        """Return the path of the table's root directory."""
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        return details_df.filter(col("col_name") == "Location").first()["data_type"]

    def days(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> list[date]:
        """List the partition dates in a range, oldest first. Uses catalog metadata without reading data files."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        days = filter(None, (partition_day(name) for (name,) in partition_rows))
        return sorted(
            day
            for day in days
            if (first_day or date.min) <= day <= (last_day or date.max)
        )

    def scan(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table, or only the partitions in a date range. Both bounds are inclusive and optional."""
        df = self.spark.table(self.name)
        if first_day is not None:
            df = df.filter(col(DAY_COLUMN) >= first_day)
        if last_day is not None:
            df = df.filter(col(DAY_COLUMN) <= last_day)
        return df

    def scan_newest_day(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read only the latest partition in a date range, as determined from catalog metadata."""
        return self.scan().filter(build_day_filter(self.days(first_day, last_day)[-1:]))

    def append(self, df: DataFrame | None) -> int:
        """Append records as is and return the number of rows written. Empty or None input returns 0."""
        self.require()
        if df is None:
            return 0
        observation = Observation()
        _prepare_for_write(df).observe(
            observation, count("*").alias("rows")
        ).write.insertInto(self.name)
        return observation.get["rows"]

    def append_once(self, df: DataFrame, idempotency_key: str) -> None:
        """Append records unless a batch with the same ``idempotency_key`` has already been appended.

        Files are first committed to a hidden staging directory in the table, then moved to their partitions.
        After a failure at any point, retrying the same call moves only the remaining files.
        """
        self.require()
        table_dir = Folder(self.spark, self.location())
        write_if_absent(
            _prepare_for_write(df),
            f"{table_dir.path}/_deliveries",
            idempotency_key,
            DAY_COLUMN,
        )
        self._adopt(
            Folder(self.spark, f"{table_dir.path}/_deliveries/{idempotency_key}"),
            table_dir,
        )

    def _adopt(self, staging_dir: Folder, table_dir: Folder) -> None:
        """Move staged files into the table and register only the affected partitions.

        The empty staging directories are kept, so a retry can find the partitions even if all files have moved.
        """

        def move_files(partition: str) -> None:
            if not table_dir.exists(partition):
                table_dir.create(partition)
            for file in staging_dir.names(partition):
                staging_dir.move(
                    f"{partition}/{file}", f"{table_dir.path}/{partition}/{file}"
                )

        partitions = staging_dir.names()
        parallel_for_each(move_files, partitions)
        day_literals = (
            f"'{day}'" if (day := partition_day(name)) else "NULL"
            for name in partitions
        )
        if partition_specs := " ".join(
            f"PARTITION ({DAY_COLUMN} = {day})" for day in day_literals
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)

    def scan_counted(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the given days (default: all) with ``copies``, the number of identical rows before compaction."""
        table_dir = Folder(self.spark, self.location())
        if not (partitions := _list_existing_partitions(table_dir, days)):
            return self.scan().limit(0).withColumn("copies", lit(1).cast("long"))
        reader = self.spark.read.schema(
            f"{SNAPSHOTS_SCHEMA}, copies BIGINT, {DAY_COLUMN} DATE"
        ).option("basePath", table_dir.path)
        df = reader.parquet(
            *(f"{table_dir.path}/{partition}" for partition in partitions)
        )
        return df.select(
            *SNAPSHOT_COLUMNS, DAY_COLUMN, coalesce("copies", lit(1)).alias("copies")
        )

    def rewrite_days(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Iterable[Day] | None = None,
    ) -> None:
        """Rewrite the given days' partitions (default: all) by applying ``transform`` to their ``scan_counted`` rows.

        New files are committed to a hidden staging directory with a manifest of the old files. They are added
        before the old files are removed, so a failure can leave temporary duplicates but never missing rows.
        The next call first completes the pending swap. Old files are archived in ``_replaced`` for a retention job.
        """
        self.require()
        table_dir = Folder(self.spark, self.location())
        self.finish_rewrite()
        partitions = _list_existing_partitions(table_dir, days)
        existing_df = self.scan_counted(map(partition_day, partitions))
        old_files = [
            f"{partition}/{file}"
            for partition in partitions
            for file in table_dir.names(partition)
        ]

        attempt_name = f"_attempt_{new_run_id()}"
        rewritten_df = cluster_by_day(
            transform(existing_df).withColumn(DAY_COLUMN, utc_date("observed_at"))
        )
        rewritten_df.write.partitionBy(DAY_COLUMN).parquet(
            f"{table_dir.path}/{attempt_name}"
        )
        table_dir.write_text(f"{attempt_name}/{_OLD_FILES}", "\n".join(old_files))
        table_dir.move(attempt_name, f"{table_dir.path}/{_REWRITE}")
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending file swap committed by ``rewrite_days``, including one that was interrupted."""
        table_dir = Folder(self.spark, self.location())
        if not table_dir.exists(_REWRITE):
            return
        staging_dir = Folder(self.spark, f"{table_dir.path}/{_REWRITE}")
        self._adopt(staging_dir, table_dir)
        staging_dir.create("_old")

        def archive_file(file: str) -> None:
            if table_dir.exists(file):
                table_dir.move(
                    file, f"{staging_dir.path}/_old/{file.replace('/', '-')}"
                )

        parallel_for_each(archive_file, staging_dir.read_text(_OLD_FILES).splitlines())
        table_dir.create(_REPLACED)
        table_dir.move(_REWRITE, f"{table_dir.path}/{_REPLACED}/{new_run_id()}")
        self.spark.catalog.refreshTable(self.name)
