"""Detect idle tables and hosts with missing or late polls."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    when,
)

from fleetscope.functions.times import MICROS_PER_MINUTE, day_of, micros_between
from fleetscope.operators.series import with_previous_sample
from fleetscope.sources.schemas import (
    CATALOG_TABLE_KEY,
    DB_SAMPLE_KEY,
    MEMBER,
    TABLE_OBJECT_KEY,
)

_READ_COUNTERS = ("rows_read", "table_scans")
_WRITE_COUNTERS = ("rows_inserted", "rows_updated", "rows_deleted")


def compute_last_use(samples: DataFrame) -> DataFrame:
    """Find each table's latest polls with read and write activity on any member or partition.

    A counter indicates activity if it changed since the previous poll and is positive; zero is
    excluded because a restart resets counters. ``idle_days`` counts calendar days from the last
    activity, or from the first sample if there was none, to the table's last sample.
    """

    def last_activity_ts(counters: tuple[str, ...]) -> Column:
        activity_flags = (
            (col(c) != col(f"previous.{c}")) & (col(c) > 0) for c in counters
        )
        return F.max(when(reduce(or_, activity_flags), col("ts")))

    counters = [*_READ_COUNTERS, *_WRITE_COUNTERS]
    deduplicated = samples.select(*TABLE_OBJECT_KEY, "ts", *counters).distinct()
    by_table = with_previous_sample(deduplicated, TABLE_OBJECT_KEY, counters).groupBy(
        *CATALOG_TABLE_KEY
    )
    table_usage = by_table.agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        last_activity_ts(_READ_COUNTERS).alias("last_read"),
        last_activity_ts(_WRITE_COUNTERS).alias("last_changed"),
    )
    idle_since = greatest("first_seen", "last_read", "last_changed")
    return table_usage.withColumn(
        "idle_days", datediff(day_of("last_seen"), day_of(idle_since))
    )


def compute_poll_coverage(
    samples: DataFrame, gap_minutes: int = 30, late_minutes: int = 15
) -> DataFrame:
    """Compute data completeness and freshness metrics per host and day.

    ``gaps`` counts samples taken more than ``gap_minutes`` after their member's previous sample.
    ``late_samples`` counts those first received more than ``late_minutes`` after their poll.
    """
    first_arrivals = samples.groupBy(*DB_SAMPLE_KEY).agg(
        F.min("received_at").alias("received_at")
    )
    gap_us = micros_between("previous.ts", "ts")
    delay_us = micros_between("ts", "received_at")
    by_day = with_previous_sample(first_arrivals, MEMBER, []).groupBy(
        "hostname", day_of("ts").alias("dt")
    )
    return by_day.agg(
        count("*").alias("samples"),
        count_distinct("member").alias("members"),
        count_if(gap_us > gap_minutes * MICROS_PER_MINUTE).alias("gaps"),
        F.max(gap_us).alias("max_silence_us"),
        count_if(delay_us > late_minutes * MICROS_PER_MINUTE).alias("late_samples"),
        F.max(delay_us).alias("max_delay_us"),
    )
