"""Tests for record validation, log line formatting and the JSON export."""

import json
import math

import pytest
from pyspark.sql.functions import col

from bytetally.functions.records import is_blank
from bytetally.operators.validation import (
    InvalidRecordError,
    format_record_log_lines,
    flag_records,
    build_rejected_rows_report,
    require_valid,
)
from bytetally.sources.inputs import HISTORY, STAGED
from bytetally.sources.json_files import read_insert_rows, write_insert_rows
from tests.compare import assert_same_rows, to_tuples
from tests.rows import NAN, make_input_df, snapshot, staged

OBSERVED_AT = "2025-05-01 01:55"


def test_is_blank_matches_only_whitespace_characters(spark):
    characters = [
        (chr(code_point),)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    blank_df = spark.createDataFrame(characters, "text STRING").filter(
        is_blank(col("text"))
    )
    assert sorted(ord(text) for (text,) in blank_df.collect()) == [
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x1680,
        *range(0x2000, 0x2007),
        *range(0x2008, 0x200B),
        0x2028,
        0x2029,
        0x205F,
        0x3000,
    ]


def test_all_validation_errors_are_listed_in_order(spark):
    all_fields_invalid = snapshot(
        None,
        -1,
        bucket="",
        project="\t",
        region=None,
        storage_class="\N{IDEOGRAPHIC SPACE}",
    )
    records = [all_fields_invalid, snapshot(OBSERVED_AT, None)]
    assert [
        row.errors
        for row in flag_records(make_input_df(spark, HISTORY, records)).collect()
    ] == [
        [
            "observedAt cannot be null",
            "region cannot be null or empty",
            "gcpProjectId cannot be null or empty",
            "bucketName cannot be null or empty",
            "storageClass cannot be null or empty",
            "totalBytes cannot be negative",
        ],
        ["totalBytes cannot be null"],
    ]


def test_valid_edge_case_records_pass_strict_mode(spark):
    records = [snapshot(OBSERVED_AT, gib) for gib in (0.0, -0.0, NAN)] + [
        snapshot(OBSERVED_AT, bucket="\N{NO-BREAK SPACE}")
    ]
    flagged_df = flag_records(require_valid(make_input_df(spark, HISTORY, records)))
    assert (
        to_tuples(flagged_df.select("is_valid", "first_error", "errors"))
        == [(True, None, ())] * 4
    )


def test_strict_mode_raises_first_error(spark):
    with pytest.raises(InvalidRecordError, match="^region cannot be null or empty$"):
        require_valid(
            make_input_df(
                spark,
                HISTORY,
                [snapshot(OBSERVED_AT), snapshot(OBSERVED_AT, -1, region=" ")],
            )
        )


def test_rejected_rows_report_lists_every_error(spark):
    records = [
        staged(snapshot(OBSERVED_AT, -1, region=""), batch=3, record_id=7),
        staged(snapshot(OBSERVED_AT), batch=3),
    ]
    assert to_tuples(
        build_rejected_rows_report(make_input_df(spark, STAGED, records))
    ) == [
        (7, 3, "Row 7: region cannot be null or empty; totalBytes cannot be negative; ")
    ]


@pytest.mark.parametrize(
    ("when", "size", "ending"),
    [
        ("2025-03-09 02:30:00", 0.125, "bytes=0.13, time=2025-03-09T02:30:00Z]"),
        (
            "2025-11-02 09:00:00.120",
            1e21,
            "bytes=1000000000000000000000.00, time=2025-11-02T09:00:00.120Z]",
        ),
        (
            "1969-12-31 23:59:59.000100",
            -0.0,
            "bytes=-0.00, time=1969-12-31T23:59:59.000100Z]",
        ),
        (OBSERVED_AT, NAN, "bytes=NaN, time=2025-05-01T01:55:00Z]"),
        (OBSERVED_AT, math.inf, "bytes=Infinity, time=2025-05-01T01:55:00Z]"),
    ],
)
def test_log_line_format(spark, when, size, ending):
    record = staged(snapshot(when, bucket="100%s", total_bytes=size))
    log_line = (
        format_record_log_lines(make_input_df(spark, STAGED, [record]))
        .first()
        .description
    )
    assert (
        log_line
        == "GcsMetric[gcpProjectId=p bucket=100%s, region=north1, class=REGIONAL, "
        + ending
    )


def test_json_export_round_trips_edge_case_values(spark, tmp_path):
    records = [
        snapshot("2025-03-09 10:00:00.000001", NAN, bucket=' "é"\n', region=""),
        snapshot(None, None, None, None, None, None),
    ] * 2
    write_insert_rows(make_input_df(spark, HISTORY, records), str(tmp_path / "rows"))

    expected = [
        ("2025-03-09 10:00:00.000001", "", "p", ' "é"\n', "REGIONAL", NAN),
        (None,) * 6,
    ] * 2
    assert_same_rows(read_insert_rows(spark, str(tmp_path / "rows")), expected)
    lines = [
        line
        for file in tmp_path.glob("rows/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [list(records[0])] * 4
