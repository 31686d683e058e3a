"""Check that label repair matches a brute-force neighbour comparison while shuffling few rows. All data is synthetic."""

import random
from datetime import timedelta

import pytest

from bytetally.functions.times import utc_date
from bytetally.operators import repair, skew
from bytetally.schemas import DAY_COLUMN, SNAPSHOT_COLUMNS
from bytetally.sources.inputs import HISTORY
from tests.compare import assert_same_rows, run_reference_sql
from tests.physical import get_physical_plan, settings
from tests.rows import parse_utc, make_daily_snapshots, make_input_df, snapshot

LABEL_COLUMNS = ("gcp_project", "region", "storage_class")
MISSING_VALUES = (None, "", " ", "unknown")


def generate_sparse_history() -> list[dict]:
    """Generate sparse and dense bucket histories around the Unix epoch, with changing labels and some deliberately invalid rows."""
    rng = random.Random(7)

    def sample_label(common_value: str, *rare_values: str) -> str | None:
        return (
            common_value
            if rng.random() < 0.8
            else rng.choice([*rare_values, *MISSING_VALUES])
        )

    rows = [
        snapshot(
            (
                None
                if rng.random() < 0.02
                else parse_utc("1969-12-01") + timedelta(hours=rng.randrange(24 * 70))
            ),
            -1 if rng.random() < 0.05 else i,
            bucket=sample_label(f"b{int(rng.expovariate(0.2))}", "UNKNOWN"),
            project=sample_label("p", "q", "UNKNOWN"),
            region=sample_label("north1", "NORTH1", "south1", "UNKNOWN"),
            storage_class=sample_label("REGIONAL", "STANDARD", "ARCHIVE"),
        )
        for i in range(900)
    ]
    return rows + rows[:50]


def repair_by_brute_force(rows: list[dict], window_days: int) -> list[tuple]:
    def normalise_labels(row: dict) -> dict:
        storage_class = (
            "REGIONAL" if row["storage_class"] == "STANDARD" else row["storage_class"]
        )
        return row | {
            "region": row["region"] and row["region"].lower(),
            "storage_class": storage_class,
        }

    def are_neighbours(left: dict, right: dict) -> bool:
        if left["bucket_name"] in MISSING_VALUES or None in (
            left["observed_at"],
            right["observed_at"],
        ):
            return False
        date_diff = left["observed_at"].date() - right["observed_at"].date()
        return (
            left["bucket_name"] == right["bucket_name"]
            and abs(date_diff.days) <= window_days
        )

    normalised_rows = [normalise_labels(row) for row in rows]
    repaired_rows = []
    for original_row, row in zip(rows, normalised_rows):
        neighbours = [other for other in normalised_rows if are_neighbours(row, other)]
        candidates = {
            name: {other[name] for other in neighbours} - set(MISSING_VALUES)
            for name in LABEL_COLUMNS
            if row[name] in MISSING_VALUES
        }
        repaired_row = row | {
            name: values.pop()
            for name, values in candidates.items()
            if len(values) == 1
        }
        changed_columns = [
            name for name in LABEL_COLUMNS if repaired_row[name] != original_row[name]
        ]
        repaired_rows.append(
            (*(repaired_row[name] for name in SNAPSHOT_COLUMNS), changed_columns)
        )
    return repaired_rows


@pytest.mark.parametrize("reach_days", [0, 1, 3, 10])
def test_repair_matches_brute_force(spark, reach_days):
    rows = generate_sparse_history()
    repaired_df = repair.repair_labels(make_input_df(spark, HISTORY, rows), reach_days)
    assert_same_rows(
        repaired_df.select(*SNAPSHOT_COLUMNS, "repaired_columns"),
        repair_by_brute_force(rows, reach_days),
    )


@pytest.mark.parametrize(
    ("history", "validity"),
    [
        ([], []),
        (make_daily_snapshots("2025-04-01", [1, 2]), [True] * 2),
        (make_daily_snapshots("2025-04-01", [1, 2], region=None), [False] * 2),
    ],
)
def test_repair_handles_empty_all_valid_and_all_invalid_history(
    plan, history, validity
):
    assert [
        row.is_valid
        for row in plan("repair_snapshot_history", history=history).collect()
    ] == validity


def test_clean_rows_avoid_shuffle_and_dirty_rows_do_not_rescan_history(
    spark, monkeypatch, data_dirs
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    history_df = HISTORY.read(spark, data_dirs["awkward"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repaired_df = repair.repair_labels(history_df)
        assert "Exchange" not in get_physical_plan(repaired_df.filter("was_sound"))
        assert set(repaired_df.filter("NOT was_sound").inputFiles()).isdisjoint(
            history_df.inputFiles()
        )
        expected = run_reference_sql(
            data_dirs["awkward"], "repair_snapshot_history"
        ).drop_columns("is_valid")
        assert_same_rows(repaired_df.select(expected.column_names), expected)


def test_nearby_label_count_is_bounded_for_long_stable_history(spark):
    def make_dated_df(rows: list[dict]):
        return make_input_df(spark, HISTORY, rows).withColumn(
            DAY_COLUMN, utc_date("observed_at")
        )

    nearby_labels_df = repair._get_nearby_labels(
        make_dated_df([snapshot("2025-04-01", region=None)]),
        make_dated_df(make_daily_snapshots("2025-01-01", [1] * 365)),
        3,
    )
    assert 0 < len(nearby_labels_df.collect()) <= 4
    assert "Broadcast" not in get_physical_plan(nearby_labels_df)
