"""Property-based tests that check invariants against plain Python reference implementations."""

from collections import Counter
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from bytetally.functions.times import utc_date, format_utc_timestamp
from bytetally.operators.history import find_records_to_append
from bytetally.operators.moves import resolve_move_chains, detect_bucket_moves
from bytetally.operators.polls import validate_series
from bytetally.operators.spend import compute_spend_concentration
from bytetally.operators.usage import bucket_sizes
from bytetally.sources.inputs import HISTORY, POLLED_SERIES, STAGED
from tests.compare import assert_same_rows, to_tuples
from tests.rows import (
    GIB,
    ONE_DAY,
    parse_utc,
    day,
    make_input_df,
    point,
    series,
    snapshot,
    staged,
)

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)

AS_OF = parse_utc("2025-03-10")
edge_seconds = st.builds(
    int.__add__, st.sampled_from([0, -43_200, -86_400]), st.integers(-6, 6)
)
point_lists = st.lists(
    st.tuples(edge_seconds, st.integers(-(2**31), 2**31 - 1) | st.just(0)), max_size=5
)


@fast_settings
@given(
    st.lists(st.datetimes(datetime(1600, 1, 1), timezones=st.just(UTC)), min_size=50)
)
def test_dates_and_formatted_timestamps_use_utc(spark, timestamps):
    snapshots_df = make_input_df(spark, HISTORY, map(snapshot, timestamps))
    expected = [(ts.date(), f"{ts:%Y-%m-%d %H:%M:%S.%f}") for ts in timestamps]
    assert (
        to_tuples(
            snapshots_df.select(
                utc_date("observed_at"), format_utc_timestamp("observed_at")
            )
        )
        == expected
    )


@fast_settings
@given(st.lists(point_lists, min_size=50))
def test_latest_point_is_selected_regardless_of_order(spark, offsets_per_series):
    polled_series, expected = [], []
    for i, offsets in enumerate(offsets_per_series):
        end_times = [
            (datetime.fromtimestamp(AS_OF.timestamp() + seconds, UTC), nanos)
            for seconds, nanos in offsets
        ]
        points = [
            point(end_time, float(position), nanos)
            for position, (end_time, nanos) in enumerate(end_times)
        ]
        polled_series.append(series(AS_OF, points, bucket=str(i)))
        ages = [-(seconds * 10**9 + nanos) for seconds, nanos in offsets]
        if ages_in_window := [age for age in ages if 0 <= age < 86_400 * 10**9]:
            expected.append((str(i), ages.index(min(ages_in_window))))
    records_df = validate_series(
        make_input_df(spark, POLLED_SERIES, polled_series)
    ).filter("is_record")
    assert_same_rows(records_df.select("bucket_name", "total_bytes"), expected)


@fast_settings
@given(st.lists(st.integers(0, 3)), st.lists(st.lists(st.integers(0, 3)), min_size=2))
def test_records_to_append_match_applying_batches_sequentially(
    spark, existing_sizes, batches
):
    expected_counts = Counter(existing_sizes)
    for batch in batches:
        expected_counts |= Counter(batch)
    records = [
        staged(snapshot(AS_OF, gib), batch_id)
        for batch_id, batch in enumerate(batches)
        for gib in batch
    ]
    history_df = make_input_df(
        spark, HISTORY, (snapshot(AS_OF, gib) for gib in existing_sizes)
    )
    to_append_df = find_records_to_append(
        make_input_df(spark, STAGED, records), history_df
    )
    assert Counter(
        row.total_bytes / GIB for row in to_append_df.collect()
    ) == expected_counts - Counter(existing_sizes)


@fast_settings
@given(st.lists(st.floats(1e-15, 1e9), min_size=30))
def test_cumulative_share_is_non_decreasing_and_ends_at_one(spark, amounts):
    rows = [(day("2025-03-01"), "p", f"b{i}", usd) for i, usd in enumerate(amounts)]
    monthly_spend_df = spark.createDataFrame(
        rows,
        "usage_month DATE, gcp_project STRING, bucket_name STRING, spend_usd DOUBLE",
    )
    ranks, shares = zip(
        *sorted(
            compute_spend_concentration(monthly_spend_df)
            .select("spend_rank", "cumulative_share")
            .collect()
        )
    )
    assert ranks == tuple(range(1, len(amounts) + 1))
    assert shares == tuple(sorted(shares)) and shares[-1] == 1


def test_move_chains_of_any_length_resolve_to_origin(spark):
    history, expected = [], []
    for length in range(2, 35):
        for hop in range(length):
            name, size = f"{length}-{hop}", 100 * length + hop
            history += [
                snapshot(AS_OF + (hop + n) * ONE_DAY, size + n, name) for n in (0, 1)
            ]
            expected.append(("p", name, "p", f"{length}-0", hop, length))
    assert_same_rows(
        resolve_move_chains(
            detect_bucket_moves(bucket_sizes(make_input_df(spark, HISTORY, history)))
        ),
        expected,
    )
