"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bytetally.plans import catalogue
from bytetally.sources import inputs
from bytetally.sources.scratch import new_run_id
from bytetally.sources.snapshot_table import SnapshotTable
from tests.awkward_tables import EdgeCaseTables
from tests.rows import append_input_rows

pytest.register_assert_rewrite("tests.compare")

INPUTS = {
    name.lower(): source
    for name, source in vars(inputs).items()
    if isinstance(source, inputs.InputSource)
}

# These settings reduce the overhead of running thousands of tiny jobs. They do not affect results.
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(spark, sample_dir, tmp_path_factory) -> dict[str, str]:
    """Return the input directories of the sample, edge-case and empty datasets, keyed by name."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    EdgeCaseTables(seed=1).write(edge_case_dir)
    for source in INPUTS.values():
        append_input_rows(empty_dir, source, [])
    return {
        "sample": sample_dir,
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return data_dirs[request.param]


@pytest.fixture
def table(spark, tmp_path) -> SnapshotTable:
    """Create an empty snapshot table."""
    return SnapshotTable(spark, f"test_{new_run_id()}").create(
        str(tmp_path / "warehouse")
    )


@pytest.fixture
def reports(tmp_path) -> str:
    """Return an output directory for job reports."""
    return str(tmp_path / "reports")


@pytest.fixture
def plan(spark, tmp_path):
    """Return a function that runs a named plan on given input rows, e.g. ``plan(name, history=[...], pricing=[...])``."""

    def run_plan(name: str, **kwargs):
        for table_name in kwargs.keys() & INPUTS.keys():
            append_input_rows(
                tmp_path / "data", INPUTS[table_name], kwargs.pop(table_name)
            )
        return catalogue()[name](spark, str(tmp_path / "data"), **kwargs)

    return run_plan
