"""Tests for the snapshot table, versioned tables and the shared scratch directory."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bytetally.jobs.merge import MergeOnReadTable
from bytetally.sources.files import Folder, TemporaryFolder
from bytetally.sources.inputs import HISTORY
from bytetally.sources.scratch import (
    materialize,
    new_run_id,
    scratch_scope,
    get_scratch_root,
)
from bytetally.sources.snapshot_table import MissingTableError, SnapshotTable
from bytetally.sources.versioned_table import VersionedTable
from tests.compare import assert_same_rows, to_tuples
from tests.faults import stop_before_move
from tests.rows import make_daily_snapshots, day, make_input_df, snapshot

FIRST = day("2025-03-01")
SECOND = day("2025-03-02")


def test_record_round_trips_with_all_fields(spark, table):
    record = snapshot(
        "2025-03-01 00:30:00.000001", storage_class="ARCHIVE", total_bytes=1_048_576.0
    )
    assert table.append(make_input_df(spark, HISTORY, [record])) == 1
    assert to_tuples(table.scan()) == [(*record.values(), FIRST)]


def test_table_has_descriptions_and_is_partitioned_by_date(spark, table):
    columns = spark.catalog.listColumns(table.name)
    assert spark.catalog.getTable(table.name).description
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == [
        "observation_date"
    ]


def test_create_preserves_existing_data_even_with_new_catalog_entry(
    spark, table, tmp_path
):
    table.append(
        make_input_df(spark, HISTORY, [snapshot("2025-03-01"), snapshot(None)])
    )
    assert table.create().scan().count() == 2
    new_table = SnapshotTable(spark, f"test_{new_run_id()}").create(
        str(tmp_path / "warehouse")
    )
    assert_same_rows(new_table.scan(), table.scan())


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    table = SnapshotTable(spark, f"test_{new_run_id()}", "sizes").create(
        str(tmp_path / "the team's data")
    )
    table.append(make_input_df(spark, HISTORY, [snapshot("2025-03-01")]))
    table.append_once(
        make_input_df(spark, HISTORY, make_daily_snapshots("2025-03-01", [1, 2])), "one"
    )
    assert (
        table.scan().count()
        == len(
            list(tmp_path.glob("the team's data/sizes/observation_date=*/*.parquet"))
        )
        == 3
    )


def test_append_accepts_empty_input_but_raises_on_missing_table(spark, table):
    assert table.append(None) == table.append(make_input_df(spark, HISTORY, [])) == 0
    with pytest.raises(MissingTableError):
        SnapshotTable(spark, table.database, "mistyped").append(
            make_input_df(spark, HISTORY, [snapshot("2025-03-01")])
        )


@pytest.mark.parametrize(
    ("first", "last", "days"),
    [(SECOND, SECOND, 1), (SECOND, None, 3), (None, SECOND, 2)],
)
def test_date_range_scan_prunes_partitions(spark, table, first, last, days):
    table.append(
        make_input_df(
            spark,
            HISTORY,
            [*make_daily_snapshots("2025-03-01", [1, 2, 3, 4]), snapshot(None)],
        )
    )
    scanned_df = table.scan(first, last)
    assert scanned_df.count() == len(scanned_df.inputFiles()) == days


@pytest.mark.parametrize(
    ("target", "skip"), [("_deliveries/one", 0), ("observation_date=", 1)]
)
def test_append_once_is_idempotent_after_partial_failure(spark, table, target, skip):
    records = make_input_df(
        spark, HISTORY, [*make_daily_snapshots("2025-03-01", [1, 2, 3]), snapshot(None)]
    )
    with stop_before_move(target, skip):
        table.append_once(records, "one")
    table.append_once(records, "one")
    table.append_once(records, "one")
    assert_same_rows(table.scan().drop("observation_date"), records)

    table.append_once(records, "two")
    assert table.scan().count() == 8


def test_append_once_registers_only_written_partitions(spark, table):
    Folder(spark, table.location()).create("observation_date=2020-01-01")
    table.append_once(make_input_df(spark, HISTORY, [snapshot("2025-03-01")]), "one")
    assert table.days() == [FIRST]


@pytest.fixture
def versioned(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(
        spark, str(tmp_path / "table"), "day DATE, value INT", partition_by="day"
    )
    assert table.is_new() and table.read().isEmpty()
    table.replace(
        spark.createDataFrame([(FIRST, 1), (SECOND, 2), (None, 3)], table.schema),
        batch_id=4,
    )
    return table


def test_replace_overwrites_or_clears_only_specified_partitions(spark, versioned):
    previous_df = versioned.read()
    untouched_dirs = versioned.folders([FIRST])
    versioned.replace(
        spark.createDataFrame([(SECOND, 20)], versioned.schema), days=[SECOND, None]
    )

    assert_same_rows(versioned.read(), [(FIRST, 1), (SECOND, 20)])
    assert versioned.folders([FIRST]) == untouched_dirs
    assert versioned.last_written_days() == [SECOND]
    assert len(versioned.superseded_folders()) == 2
    assert previous_df.count() == 3


def test_interrupted_replace_leaves_table_unchanged(spark, versioned):
    with stop_before_move("_current"):
        versioned.replace(
            spark.createDataFrame([(FIRST, 10)], versioned.schema), batch_id=5
        )
    assert_same_rows(versioned.read(), [(FIRST, 1), (SECOND, 2), (None, 3)])
    assert not versioned.has_batch(5)


def test_has_batch_detects_replay_and_rejects_reset_checkpoint(versioned):
    assert versioned.has_batch(4)
    with pytest.raises(RuntimeError, match="checkpoint"):
        versioned.has_batch(0)


def test_appends_are_merged_on_read_and_compacted_after_max_appends(spark, tmp_path):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("value").alias("value"))

    table = MergeOnReadTable(
        spark,
        str(tmp_path / "table"),
        "day DATE, value BIGINT",
        sum_by_day,
        partition_by="day",
    )
    table.max_appends = 2
    table.add(
        spark.createDataFrame([(FIRST, 1), (SECOND, 1)], table.schema), batch_id=0
    )
    untouched_dirs = table.folders([FIRST])
    dir_counts = []
    for batch_id in range(1, 4):
        table.add(spark.createDataFrame([(SECOND, 1)], table.schema), batch_id)
        dir_counts.append(len(table.folders([SECOND])))
    assert dir_counts == [2, 3, 2] and table.folders([FIRST]) == untouched_dirs
    assert_same_rows(table.merged(), [(FIRST, 1), (SECOND, 4)])


def test_retention_expires_only_superseded_versions_written_by_same_instance(
    spark, versioned, tmp_path
):
    preexisting_dirs = versioned.folders([FIRST])
    reopened = VersionedTable(
        spark, str(tmp_path / "table"), "day DATE, value INT", partition_by="day"
    )
    reopened.retention = timedelta(0)
    for value in (10, 11, 12):
        reopened.replace(
            spark.createDataFrame([(FIRST, value)], reopened.schema), days=[]
        )
    assert reopened.superseded_folders() == preexisting_dirs
    assert_same_rows(reopened.read(), [(FIRST, 12), (SECOND, 2), (None, 3)])


def test_materialize_writes_to_scratch_root(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_written_within_scope(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    after_df = materialize(spark.range(3))
    assert not any(Folder(spark, file).exists() for file in scoped_files)
    assert before_df.count() == after_df.count() == 3


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_scratch_root(session) == "hdfs:///shared"
