"""Health metrics computed from the counters of a single database sample. Values are cumulative
since database activation; see ``fleetscope.trends`` for per-interval metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from fleetscope.functions.arithmetic import (
    quotient,
    ratio,
    total,
    integer_percent,
    decimal_sum,
)
from fleetscope.functions.columns import grade, is_true, or_zero
from fleetscope.operators.rows import deduplicate
from fleetscope.sources.schemas import DB_SAMPLE_KEY

# Grading thresholds as (labels by inclusive upper bound, label above the highest bound).
READ_EFFICIENCY_BANDS = (
    {10: "very good", 100: "potentially acceptable", 1000: "poor"},
    "very bad",
)
TRANSACTIONAL_SYNC_BANDS = ({50: "needs work", 80: "marginal", 90: "good"}, "excellent")
WAREHOUSE_SYNC_BANDS = ({25: "needs work", 50: "good"}, "excellent")
WAIT_BANDS = ({24: "good", 40: "watch"}, "problem")

_SORT_METRICS = (
    """total_sorts sort_overflows total_section_sorts active_sorts active_hash_joins
    active_sorts_top active_sort_consumers_top sort_consumer_heap_top sort_consumer_shrheap_top
    sort_heap_allocated sort_heap_top sort_shrheap_allocated sort_shrheap_top""".split()
)


def read_health(samples: DataFrame) -> DataFrame:
    """Grade each sample on rows read per row returned and on its synchronous read percentage.

    Both degrade when scans replace index access. ``read_efficiency`` is -1, with a null grade,
    if no rows have been returned. The output also includes the statement cache hit ratio.
    """
    has_returned_rows = or_zero("rows_returned") != 0
    async_reads = decimal_sum(
        "pool_async_data_reads", "pool_async_index_reads", "pool_async_col_reads"
    )
    physical_reads = decimal_sum(
        "pool_data_p_reads", "pool_index_p_reads", "pool_col_p_reads"
    )
    cache_hits = decimal_sum("pkg_cache_lookups") - col("pkg_cache_inserts")
    metrics = deduplicate(
        samples,
        DB_SAMPLE_KEY,
        "workload",
        quotient("rows_read", "rows_returned").alias("read_efficiency_int"),
        when(has_returned_rows, ratio("rows_read", "rows_returned", 5))
        .otherwise(-1)
        .alias("read_efficiency"),
        (100 - integer_percent(async_reads, physical_reads + 1)).alias("sync_read_pct"),
        ratio(cache_hits, "pkg_cache_lookups", 3).alias("cache_hit_ratio"),
    )
    return metrics.select(
        *DB_SAMPLE_KEY,
        "read_efficiency_int",
        "read_efficiency",
        grade(nullif("read_efficiency", lit(-1)), *READ_EFFICIENCY_BANDS).alias(
            "efficiency_band"
        ),
        "sync_read_pct",
        when(col("workload") == "DWH", grade("sync_read_pct", *WAREHOUSE_SYNC_BANDS))
        .otherwise(grade("sync_read_pct", *TRANSACTIONAL_SYNC_BANDS))
        .alias("sync_band"),
        "cache_hit_ratio",
    )


def wait_profile(samples: DataFrame) -> DataFrame:
    """Report each database's wait time and its breakdown by wait type, as integer percentages."""
    processing_time = col("total_request_time") - col("total_wait_time")
    metrics = deduplicate(
        samples,
        DB_SAMPLE_KEY,
        integer_percent("total_wait_time", "total_request_time").alias(
            "request_wait_pct"
        ),
        integer_percent("total_act_wait_time", "total_act_time").alias(
            "activity_wait_pct"
        ),
        integer_percent("pool_read_time", "total_wait_time").alias("pool_read_pct"),
        integer_percent("log_disk_wait_time", "total_wait_time").alias("log_disk_pct"),
        integer_percent("lock_wait_time", "total_wait_time").alias("lock_wait_pct"),
        integer_percent("total_compile_proc_time", processing_time).alias(
            "compile_pct"
        ),
    )
    return metrics.select(
        *DB_SAMPLE_KEY,
        "request_wait_pct",
        "activity_wait_pct",
        grade("request_wait_pct", *WAIT_BANDS).alias("request_verdict"),
        grade("activity_wait_pct", *WAIT_BANDS).alias("activity_verdict"),
        "pool_read_pct",
        "log_disk_pct",
        "lock_wait_pct",
        "compile_pct",
    )


def log_health(samples: DataFrame) -> DataFrame:
    """Report average log write time and log reads for currently committed data."""
    return deduplicate(
        samples.filter(col("txlog").isNotNull()),
        DB_SAMPLE_KEY,
        ratio("txlog.log_write_time", "txlog.num_log_write_io", 5).alias(
            "avg_log_write_ms"
        ),
        "txlog.cur_commit_disk_log_reads",
        "txlog.cur_commit_log_buff_log_reads",
        "txlog.cur_commit_total_log_reads",
    )


def sort_health(samples: DataFrame) -> DataFrame:
    """Report the spill rate of sorts, hash joins and hash aggregations, with sort memory usage."""
    operations = total("total_sorts", "total_hash_joins", "total_hash_grpbys")
    spills = total("sort_overflows", "hash_join_overflows", "hash_grpby_overflows")
    sort_io_time = col("total_section_sort_time") - col("total_section_sort_proc_time")
    return deduplicate(
        samples,
        DB_SAMPLE_KEY,
        integer_percent("sort_overflows", "total_sorts").alias("overflow_pct"),
        sort_io_time.alias("sort_io_time"),
        operations.alias("spill_operations"),
        spills.alias("spills"),
        integer_percent(spills, operations).alias("spill_pct"),
        is_true(col("sort_overflows") > 0).alias("under_pressure"),
        *_SORT_METRICS,
    )
