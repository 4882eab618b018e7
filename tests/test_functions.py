"""Tests that column expressions match Python's exact integer and datetime arithmetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fleetscope.functions import times
from fleetscope.functions.arithmetic import (
    percent,
    quotient,
    ratio,
    total,
    integer_percent,
)
from fleetscope.functions.counters import COUNTER_MAX, increase, wrapped_delta

BOUNDARY_VALUES = [
    None,
    0,
    1,
    -1,
    3,
    29,
    100,
    2**53 + 1,
    COUNTER_MAX - 1,
    COUNTER_MAX,
    -COUNTER_MAX,
]
NUMBERS = st.integers(-COUNTER_MAX, COUNTER_MAX)


def truncated_quotient(dividend, divisor, factor=1, scale=0):
    if dividend is None or not divisor:
        return None
    return Fraction(int(Fraction(dividend * factor * 10**scale, divisor)), 10**scale)


def as_bigint(number):
    return number if number is not None and -(2**63) <= number <= COUNTER_MAX else None


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS), min_size=50))
def test_quotients_are_exact_and_truncate_toward_zero(spark, pairs):
    pairs = pairs + [(a, b) for a in BOUNDARY_VALUES for b in BOUNDARY_VALUES]
    result_df = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        "*",
        quotient("a", "b"),
        integer_percent("a", "b"),
        ratio("a", "b", 5),
        percent("a", "b"),
        total("a", "b"),
    )
    for a, b, *results in result_df.collect():
        assert results == [
            truncated_quotient(a, b),
            as_bigint(truncated_quotient(a, b, 100)),
            truncated_quotient(a, b, scale=5),
            truncated_quotient(a, b, 100, 2),
            None if None in (a, b) else as_bigint(a + b),
        ]


def test_counter_decrease_is_treated_as_wraparound_or_reset(spark):
    cases = [
        (10, None, 10, None),
        (10, 4, 6, 6),
        (4, 4, 0, 0),
        (5, COUNTER_MAX - 2, 7, 5),
        (5, 100, 9223372036854775712, 5),
        (COUNTER_MAX, 0, COUNTER_MAX, COUNTER_MAX),
        (None, 4, None, None),
    ]
    counters_df = spark.createDataFrame(
        [case[:2] for case in cases], "now bigint, was bigint"
    )
    result_df = counters_df.select(
        "*", wrapped_delta("now", "was"), increase("now", "was")
    )
    assert list(map(tuple, result_df.collect())) == cases


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    start = datetime(2025, 3, 9, 1, 59, 59, 999_999)
    end = datetime(2025, 3, 9, 2, 30, 5, 7)
    start_col = times.timestamp_literal(start)
    end_col = times.timestamp_literal(end)
    result_df = spark.range(1).select(
        times.format_time_of_day(end_col),
        times.period_start(end_col, 3600),
        times.micros_between(start_col, end_col),
        times.add_minutes(start_col, lit(30)),
    )
    assert tuple(result_df.first()) == (
        "02:30:05",
        datetime(2025, 3, 9, 2),
        (end - start) // timedelta(microseconds=1),
        start + timedelta(minutes=30),
    )
