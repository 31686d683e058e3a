"""A versioned Parquet table with atomic partition overwrites and appends.

Spark's built-in overwrite deletes a partition before it moves the new files in. That is unsafe for a job
that merges into a table: a failure between the two steps loses its input. Here each write goes to a new
folder and is committed by renaming a small manifest file into place, which maps partitions to folders::

    path/version=20250501_020000_ab12/observation_date=2025-04-30/part-....parquet
    path/_current/00000007.json
"""

import json
import time
from collections import deque
from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bytetally.sources.days import Day, cluster_by_day, partition_day, partition_name
from bytetally.sources.files import Folder, ManagedFolder
from bytetally.sources.scratch import new_run_id

_MANIFEST_DIR = "_current"
_UNPARTITIONED_KEY = ""


class _Manifest(NamedTuple):
    """Commit metadata: the version written, the last batch ID, and each partition's latest and earlier versions."""

    number: int
    version: str | None
    batch_id: int | None
    versions: dict[str, str]
    earlier: dict[str, list[str]] = {}

    def layers(self, partition: str) -> list[str]:
        """Return the version folders that hold a partition's rows, oldest first."""
        return [*self.earlier.get(partition, ()), self.versions[partition]]


def _manifest_path(number: int) -> str:
    return f"{_MANIFEST_DIR}/{number:08d}.json"


class VersionedTable:
    """A single-writer table, optionally partitioned by a date column.

    Overwritten data stays on disk for in-flight readers. An instance deletes the files it wrote itself
    once they have been superseded for ``retention``, which bounds a running stream's disk usage. Files
    from earlier runs are never deleted; ``superseded_folders`` lists them.
    """

    retention = timedelta(hours=6)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._newest_seen = 0
        self._own_layers: dict[tuple[str, str], ManagedFolder] = {}
        self._retired: deque[tuple[float, ManagedFolder, str]] = deque()

    def _pointer(self) -> _Manifest:
        # Manifests are numbered consecutively, so an exponential search finds the latest in a few probes.
        step = 1
        while step:
            if self._folder.exists(_manifest_path(self._newest_seen + step)):
                self._newest_seen += step
                step *= 2
            else:
                step //= 2
        if not self._newest_seen:
            return _Manifest(number=0, version=None, batch_id=None, versions={})
        return _Manifest(
            **json.loads(self._folder.read_text(_manifest_path(self._newest_seen)))
        )

    def _partitions(self, days: Iterable[Day]) -> set[str]:
        return {
            (
                partition_name(self.partition_by, day)
                if self.partition_by
                else _UNPARTITIONED_KEY
            )
            for day in days
        }

    def _partitions_in(self, version: str) -> list[str]:
        return (
            self._folder.names(version) if self.partition_by else [_UNPARTITIONED_KEY]
        )

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._pointer().number == 0

    def days(self) -> list[Day]:
        """Return the partition dates of a partitioned table."""
        return [partition_day(name) for name in self._pointer().versions]

    def last_written_days(self) -> list[Day]:
        """Return the partition dates written by the latest commit, for updating a downstream table."""
        manifest = self._pointer()
        return [
            partition_day(name)
            for name, version in manifest.versions.items()
            if version == manifest.version
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. A restarted stream replays its last batch."""
        last_batch_id = self._pointer().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._folder.path} is ahead of its stream; was the checkpoint reset?"
            )
        return batch_id == last_batch_id

    def folders(self, days: Iterable[Day] | None = None) -> list[str]:
        """Return the data folders of the current snapshot, optionally limited to ``days``."""
        manifest = self._pointer()
        partitions = (
            manifest.versions.keys()
            if days is None
            else manifest.versions.keys() & self._partitions(days)
        )
        return [
            f"{self._folder.path}/{version}/{name}"
            for name in sorted(partitions)
            for version in manifest.layers(name)
        ]

    def days_appended_to(self, min_appends: int = 1) -> list[Day]:
        """Return the partition dates with at least ``min_appends`` appends since their first write or last overwrite."""
        partitions = (
            name
            for name, versions in self._pointer().earlier.items()
            if len(versions) >= min_appends
        )
        return [
            partition_day(name) if self.partition_by else None for name in partitions
        ]

    def superseded_folders(self) -> list[str]:
        """Return superseded and orphaned folders, which a retention job may delete while no writer is running."""
        versions = self._folder.names()
        all_folders = {
            f"{self._folder.path}/{v}/{name}"
            for v in versions
            for name in self._partitions_in(v)
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``days``. Later writes do not affect the result."""
        folders = self.folders(days)
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*folders).select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        days: Iterable[Day] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table with ``df`` or, if ``days`` is given, only those partitions and the ones in ``df``.

        The change is atomic for readers. ``batch_id`` is recorded in the same commit.
        """
        previous = self._pointer()
        version, written_partitions = self._write(df)
        replaced_partitions = (
            previous.versions.keys()
            if days is None
            else self._partitions(days).union(written_partitions)
        )
        versions = {
            name: old
            for name, old in previous.versions.items()
            if name not in replaced_partitions
        }
        earlier = {
            name: old
            for name, old in previous.earlier.items()
            if name not in replaced_partitions
        }
        self._commit(
            previous,
            version,
            batch_id,
            versions | dict.fromkeys(written_partitions, version),
            earlier,
        )
        for name in previous.versions.keys() & replaced_partitions:
            for old_version in previous.layers(name):
                if owned_folder := self._own_layers.pop((old_version, name), None):
                    self._retired.append((time.monotonic(), owned_folder, name))
        self._expire()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically append ``df`` and record ``batch_id`` in the same commit."""
        previous = self._pointer()
        version, written_partitions = self._write(df)
        earlier = previous.earlier | {
            name: previous.layers(name)
            for name in previous.versions.keys() & written_partitions
        }
        self._commit(
            previous,
            version,
            batch_id,
            previous.versions | dict.fromkeys(written_partitions, version),
            earlier,
        )

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        version = f"version={new_run_id()}"
        folder = ManagedFolder(self.spark, f"{self._folder.path}/{version}")
        df = df.select(*self.schema.names)
        if self.partition_by:
            df = cluster_by_day(df, self.partition_by)
        df.write.parquet(folder.path, mode="append", partitionBy=self.partition_by)
        written_partitions = self._partitions_in(version)
        self._own_layers |= {(version, name): folder for name in written_partitions}
        return version, written_partitions

    def _commit(
        self,
        previous: _Manifest,
        version: str,
        batch_id: int | None,
        versions: dict,
        earlier: dict,
    ) -> None:
        batch_id = previous.batch_id if batch_id is None else batch_id
        manifest = _Manifest(previous.number + 1, version, batch_id, versions, earlier)
        self._folder.create(_MANIFEST_DIR)
        self._folder.write_text(f"{version}/_pointer", json.dumps(manifest._asdict()))
        self._folder.move(
            f"{version}/_pointer",
            f"{self._folder.path}/{_manifest_path(manifest.number)}",
        )

    def _expire(self) -> None:
        while (
            self._retired
            and time.monotonic() - self._retired[0][0] >= self.retention.total_seconds()
        ):
            _, owned_folder, name = self._retired.popleft()
            owned_folder.remove(name)
