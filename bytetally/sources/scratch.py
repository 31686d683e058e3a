"""Intermediate results and run reports, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bytetally.sources.files import Folder, TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_run_id() -> str:
    """Generate a unique ID that sorts by time and is safe in paths and SQL identifiers."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bytetally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/bytetally/{prefix}_{new_run_id()}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return the stored copy.

    This truncates the lineage, isolates the rows from later source changes and gives the planner accurate
    size statistics. The copy is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    temp_dir = TemporaryFolder(
        df.sparkSession, new_scratch_path(df.sparkSession, "stage")
    )
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(temp_dir.remove)
    return _write_and_reload(df, f"{temp_dir.path}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data that ``materialize`` wrote in this scope. Intended for long-running applications."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def write_report(df: DataFrame, report_dir: str) -> DataFrame:
    """Write a DataFrame to a new ``run=...`` partition of ``report_dir`` and return the stored copy."""
    return _write_and_reload(df, f"{report_dir}/run={new_run_id()}")


def write_if_absent(
    df: DataFrame, parent_path: str, name: str, *partition_by: str
) -> None:
    """Atomically write ``parent_path/name`` unless it already exists, so retries are idempotent."""
    parent_dir = Folder(df.sparkSession, parent_path)
    if not parent_dir.exists(name):
        attempt_name = f"_attempt_{new_run_id()}"
        df.write.partitionBy(*partition_by).parquet(f"{parent_dir.path}/{attempt_name}")
        parent_dir.move(attempt_name, f"{parent_dir.path}/{name}")
