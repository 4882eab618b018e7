"""Counter deltas, rates and wait summaries between consecutive polls."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, try_sum

from fleetscope.functions.arithmetic import ratio, integer_percent
from fleetscope.functions.columns import is_true
from fleetscope.functions.counters import increase, wrapped_delta
from fleetscope.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    period_start,
)
from fleetscope.operators.rows import deduplicate
from fleetscope.operators.series import with_previous_sample
from fleetscope.sources.schemas import (
    DB_SAMPLE_KEY,
    MEMBER,
    TABLE_COUNTERS,
    TABLE_OBJECT_KEY,
    TABLE_SAMPLE_KEY,
)

# Map each output column to its source database counter.
RATE_COUNTERS = {
    "commits_per_s": "total_app_commits",
    "rollbacks_per_s": "total_app_rollbacks",
    "activities_per_s": "activities_completed",
}
TIME_COUNTERS = {
    "request_ms": "total_request_time",
    "wait_ms": "total_wait_time",
    "idle_ms": "client_idle_wait_time",
    "pool_read_ms": "pool_read_time",
    "log_disk_ms": "log_disk_wait_time",
    "lock_wait_ms": "lock_wait_time",
    "compile_ms": "total_compile_proc_time",
}


def compute_table_deltas(samples: DataFrame) -> DataFrame:
    """Turn cumulative table counters into their growth since the object's previous sample.

    A first sample keeps its whole counters. A fall is taken as a wrap and sets ``decreased``.
    """
    deduplicated = deduplicate(samples, TABLE_SAMPLE_KEY, *TABLE_COUNTERS)
    any_decreased = reduce(
        or_, (col(name) < col(f"previous.{name}") for name in TABLE_COUNTERS)
    )
    return with_previous_sample(deduplicated, TABLE_OBJECT_KEY, TABLE_COUNTERS).select(
        *TABLE_SAMPLE_KEY,
        col("previous.ts").alias("previous_ts"),
        micros_between("previous.ts", "ts").alias("elapsed_us"),
        *(
            wrapped_delta(name, f"previous.{name}").alias(name)
            for name in TABLE_COUNTERS
        ),
        is_true(any_decreased).alias("decreased"),
    )


def compute_throughput(samples: DataFrame) -> DataFrame:
    """Compute commits, rollbacks and completed activities per second between polls."""
    elapsed_s = micros_between("previous.ts", "ts") / MICROS_PER_SECOND
    return _pair_consecutive_samples(samples, *RATE_COUNTERS.values()).select(
        *DB_SAMPLE_KEY,
        col("previous.ts").alias("previous_ts"),
        elapsed_s.alias("elapsed_s"),
        *(
            (increase(counter, f"previous.{counter}") / elapsed_s).alias(name)
            for name, counter in RATE_COUNTERS.items()
        ),
    )


def summarise_waits(
    samples: DataFrame, interval_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarise client idle, wait and compile time per host and period."""
    time_deltas = _pair_consecutive_samples(samples, *TIME_COUNTERS.values()).select(
        *DB_SAMPLE_KEY, *time_counter_deltas()
    )
    return sum_time_deltas_per_period(time_deltas, interval_s).withColumns(
        {
            "pool_read_pct": integer_percent("pool_read_ms", "wait_ms"),
            "log_disk_pct": integer_percent("log_disk_ms", "wait_ms"),
            "lock_wait_pct": integer_percent("lock_wait_ms", "wait_ms"),
            "compile_pct": integer_percent(
                "compile_ms", col("request_ms") - col("wait_ms")
            ),
            "idle_ratio": ratio("idle_ms", "request_ms"),
        }
    )


def time_counter_deltas() -> list[Column]:
    """Return a delta expression for each time counter. Requires a ``previous`` struct column."""
    return [
        increase(counter, f"previous.{counter}").alias(name)
        for name, counter in TIME_COUNTERS.items()
    ]


def sum_time_deltas_per_period(time_deltas: DataFrame, interval_s: int) -> DataFrame:
    """Sum the ``time_counter_deltas`` columns per host and period of ``interval_s`` seconds."""
    return (
        time_deltas.groupBy(
            "hostname", period_start("ts", interval_s).alias("window_start")
        )
        .agg(
            count("*").alias("intervals"),
            *(try_sum(name).alias(name) for name in TIME_COUNTERS),
        )
        .withColumn("wait_pct", integer_percent("wait_ms", "request_ms"))
    )


def _pair_consecutive_samples(samples: DataFrame, *counters: str) -> DataFrame:
    paired = with_previous_sample(
        deduplicate(samples, DB_SAMPLE_KEY, *counters), MEMBER, counters
    )
    return paired.filter(col("previous").isNotNull())
