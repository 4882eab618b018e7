"""Connection, running statement and lock wait metrics from database samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_multiply, try_sum, when

from fleetscope.functions.arithmetic import percent, quotient, ratio, decimal_sum
from fleetscope.functions.text import truncate_column
from fleetscope.functions.times import micros_between
from fleetscope.operators.rows import entries
from fleetscope.sources.schemas import DB_SAMPLE_KEY, POLL_KEY

_SORT_MEMORY_METRICS = """total_sorts sort_overflows sort_heap_allocated sort_heap_top
    sort_shrheap_allocated sort_shrheap_top sort_consumer_heap_top sort_consumer_shrheap_top
    active_sorts active_sorts_top active_sort_consumers active_sort_consumers_top""".split()


def idle_ratio(samples: DataFrame, period_s: int = 60) -> DataFrame:
    """Compute the ratio of client idle time to database request time.

    A connection with no requests was idle for the whole period, which does not reflect
    application performance, so that time is subtracted.
    """
    totals = (
        entries(samples, DB_SAMPLE_KEY, "connections")
        .groupBy(*DB_SAMPLE_KEY)
        .agg(
            count("*").alias("connection_count"),
            count_if(col("total_request_time") == 0).alias("idle_connections"),
            try_sum("client_idle_wait_time").alias("idle_wait_ms"),
            try_sum("total_request_time").alias("request_ms"),
        )
    )
    adjusted_idle_ms = (
        decimal_sum("idle_wait_ms") - col("idle_connections") * period_s * 1000
    )
    return totals.withColumn("idle_ratio", ratio(adjusted_idle_ms, "request_ms"))


def connection_overflows(samples: DataFrame) -> DataFrame:
    """Report the sort overflow percentage for each connection.

    ``percentage_overflows`` applies integer division before scaling, so it is a multiple of 100
    and flags connections where every sort overflows. ``overflow_pct_precise`` is the actual rate.
    """
    zero_if_no_sorts = when(col("total_sorts") == 0, 0)
    coarse_pct = try_multiply(quotient("sort_overflows", "total_sorts"), lit(100))
    precise_pct = percent("sort_overflows", "total_sorts")
    return entries(samples, DB_SAMPLE_KEY, "connections").select(
        *DB_SAMPLE_KEY,
        "application_handle",
        "total_sorts",
        "sort_overflows",
        zero_if_no_sorts.otherwise(coarse_pct).alias("percentage_overflows"),
        zero_if_no_sorts.otherwise(precise_pct).alias("overflow_pct_precise"),
    )


def overflowing_activities(samples: DataFrame, text_width: int = 100) -> DataFrame:
    """List running statements with sort overflows, along with their sort memory usage."""
    overflowing = F.filter("activities", lambda activity: activity.sort_overflows > 0)
    return entries(
        samples.withColumn("activities", overflowing), DB_SAMPLE_KEY, "activities"
    ).select(
        *DB_SAMPLE_KEY,
        "application_handle",
        "activity_type",
        truncate_column("stmt_text", text_width),
        *_SORT_MEMORY_METRICS,
    )


def lock_waits(samples: DataFrame) -> DataFrame:
    """Report the waiter count and longest elapsed wait per lock and poll."""
    return (
        entries(samples, DB_SAMPLE_KEY, "waiting_locks")
        .groupBy(*POLL_KEY, "lock_name", "lock_object_type")
        .agg(
            count("*").alias("waiters"),
            count_if(col("lock_escalation") == "Y").alias("escalations"),
            F.max(micros_between("lock_wait_start_time", "ts")).alias(
                "longest_wait_us"
            ),
        )
    )
