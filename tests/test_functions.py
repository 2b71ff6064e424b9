from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickloom.functions import numbers, times
from clickloom.functions.fingerprints import fingerprint, row_hash
from tests.samples import create_dataframe


def evaluate(spark, function, values, value_type):
    df = create_dataframe(spark, [{"x": value} for value in values], f"x {value_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_calendar_parts_start_week_on_monday_and_ignore_timezone(spark):
    monday = datetime(2024, 4, 1, 23, 59, 58)
    berlin_dst_gap = datetime(2024, 3, 31, 2, 30)

    def extract_parts(timestamp):
        return F.array(*times.calendar_parts(timestamp).values())

    actual = evaluate(spark, extract_parts, [monday, berlin_dst_gap], "timestamp_ntz")
    assert actual == [[23, 1, 59, 58, 0], [2, 31, 30, 0, 6]]


def test_start_of_hour_ignores_timezone(spark):
    actual = evaluate(
        spark,
        times.start_of_hour,
        [datetime(2024, 3, 31, 2, 30, 1, 5)],
        "timestamp_ntz",
    )
    assert actual == [datetime(2024, 3, 31, 2)]


def test_seconds_round_down_and_wrap_at_24_hours(spark):
    start = datetime(2024, 3, 30, 12)
    end_times = [
        start + timedelta(seconds=seconds)
        for seconds in (0, 0.9, -0.5, -5, 86_400, 86_405)
    ]

    def compute_elapsed_and_wrapped(end):
        seconds = times.seconds_between(F.lit(str(start)).cast("timestamp_ntz"), end)
        return F.array(seconds, times.seconds_within_day(seconds))

    actual = evaluate(spark, compute_elapsed_and_wrapped, end_times, "timestamp_ntz")
    assert actual == [
        [0, 0],
        [0, 0],
        [-1, 86_399],
        [-5, 86_395],
        [86_400, 0],
        [86_405, 5],
    ]


@pytest.mark.parametrize(
    ("target", "values", "expected"),
    [
        ("uint8", [255, 300, -1, None], [255, 44, 255, None]),
        ("uint16", [65_535, 65_536], [65_535, 0]),
        ("uint32", [2**32 - 1, 2**32 + 7], [2**32 - 1, 7]),
        ("float", [2**24 + 1], [2.0**24]),
    ],
)
def test_narrowing_cast_wraps_on_overflow(spark, target, values, expected):
    assert (
        evaluate(
            spark, lambda x: numbers.cast_with_wraparound(x, target), values, "bigint"
        )
        == expected
    )


def test_power_of_two_floor_is_exact_at_boundaries(spark):
    values = [2**bits + offset for bits in range(1, 44) for offset in (-1, 0, 1)]
    expected = [1 << (value.bit_length() - 1) for value in values]
    assert evaluate(spark, numbers.power_of_two_floor, [-1, 0, *values], "bigint") == [
        -1,
        0,
        *expected,
    ]


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def compute_fingerprint(*pairs):
        df = create_dataframe(
            spark, [{"a": a, "b": b} for a, b in pairs], "a int, b int"
        )
        return df.agg(fingerprint(row_hash(["a", "b"]))).first()[0]

    assert compute_fingerprint((1, 2), (3, 4)) == compute_fingerprint((3, 4), (1, 2))
    assert compute_fingerprint((1, 2), (3, 4)) != compute_fingerprint((1, 4), (3, 2))
    assert compute_fingerprint((5, None)) != compute_fingerprint((None, 5))
    assert compute_fingerprint((1, 2), (1, 2)) != compute_fingerprint((3, 4), (3, 4))
