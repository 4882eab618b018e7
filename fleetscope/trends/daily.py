"""Daily aggregates for trend charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    try_divide,
    try_sum,
    when,
)

from fleetscope.functions.arithmetic import percent, total, decimal_sum
from fleetscope.functions.counters import increase
from fleetscope.functions.text import truncate_column
from fleetscope.functions.times import day_of, micros_between
from fleetscope.operators.ranking import top_k
from fleetscope.operators.rows import entries, explode_first_entries, deduplicate
from fleetscope.operators.series import with_previous_sample
from fleetscope.sources.schemas import (
    CACHE_ENTRY_KEY,
    DB_SAMPLE_KEY,
    MEMBER,
    POOL_LOGICAL_READS,
    POOL_PHYSICAL_READS,
    STMT_SAMPLE_KEY,
)


def bufferpool_hit_ratio(samples: DataFrame) -> DataFrame:
    """Report each buffer pool's daily hit ratio, computed from that day's reads.

    The cumulative ratio since activation barely changes after a few weeks, so it masks daily drops.
    """
    pools = explode_first_entries(
        samples,
        DB_SAMPLE_KEY,
        "bufferpools",
        "bp_name",
        logical=total(*POOL_LOGICAL_READS),
        physical=total(*POOL_PHYSICAL_READS),
    )
    logical_delta = increase("logical", "previous.logical")
    physical_delta = increase("physical", "previous.physical")
    has_both_deltas = logical_delta.isNotNull() & physical_delta.isNotNull()
    hits = col("logical_reads") - col("physical_reads")
    return (
        with_previous_sample(pools, [*MEMBER, "bp_name"], ["logical", "physical"])
        .filter(col("previous").isNotNull())
        .groupBy("hostname", "bp_name", day_of("ts").alias("dt"))
        .agg(
            try_sum(when(has_both_deltas, logical_delta).otherwise(0)).alias(
                "logical_reads"
            ),
            try_sum(when(has_both_deltas, physical_delta).otherwise(0)).alias(
                "physical_reads"
            ),
        )
        .withColumn("hit_ratio", percent(hits, "logical_reads"))
    )


def fleet_top_statements(statements: DataFrame, k: int = 5) -> DataFrame:
    """List each day's top ``k`` statements by CPU time across all hosts.

    ``stmtid`` identifies a statement regardless of its literals or host. A cache entry's first
    sample counts in full, as its counters started at zero when it was cached.
    """
    counters = {"cpu_time": "total_cpu_time", "executions": "num_executions"}
    samples = deduplicate(
        statements,
        STMT_SAMPLE_KEY,
        "stmtid",
        truncate_column("stmt_text", 200),
        *counters.values(),
    )
    deltas = {
        name: when(col("previous").isNull(), col(counter)).otherwise(
            increase(counter, f"previous.{counter}")
        )
        for name, counter in counters.items()
    }
    daily_totals = (
        with_previous_sample(samples, CACHE_ENTRY_KEY, list(counters.values()))
        .filter(col("stmtid").isNotNull())
        .groupBy(day_of("ts").alias("dt"), "stmtid")
        .agg(
            *(try_sum(delta).alias(name) for name, delta in deltas.items()),
            count_distinct("hostname").alias("host_count"),
            F.min("stmt_text").alias("stmt_text"),
        )
    )
    return top_k(
        daily_totals, ["dt"], [desc_nulls_last("cpu_time"), "stmtid"], k
    ).select("dt", "stmtid", "place", *counters, "host_count", "stmt_text")


def replication_lag(samples: DataFrame) -> DataFrame:
    """Report standby replication lag and the count of not-connected readings per host and day."""
    replay_lag = micros_between("standby_replay_log_time", "primary_log_time")
    mean_gap = try_divide(
        F.sum(decimal_sum("hadr_log_gap")).cast("double"), count("hadr_log_gap")
    )
    return (
        entries(samples, DB_SAMPLE_KEY, "standbys")
        .groupBy("hostname", day_of("ts").alias("dt"))
        .agg(
            count("*").alias("readings"),
            count_if(col("hadr_connect_status") != "CONNECTED").alias("not_connected"),
            F.max("hadr_log_gap").alias("max_log_gap"),
            mean_gap.alias("avg_log_gap"),
            F.max(replay_lag).alias("max_replay_lag_us"),
        )
    )
