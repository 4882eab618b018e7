"""Per-entry and aggregate metrics for the statement cache."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    transform,
)

from fleetscope.functions.arithmetic import (
    percent,
    quotient,
    ratio,
    total,
    integer_percent,
    decimal_sum,
)
from fleetscope.functions.columns import case_when, is_true
from fleetscope.functions.counters import COUNTER_MAX
from fleetscope.functions.text import truncate_column
from fleetscope.functions.times import add_minutes
from fleetscope.operators.rows import deduplicate
from fleetscope.sources.schemas import POLL_KEY, STMT_SAMPLE_KEY
from fleetscope.statements.columns import is_dynamic, sample_key

# Inclusive execution count ranges for rarely and heavily reused statements.
REUSE_BUCKETS = {
    "0-1": (0, 1),
    "2-5": (2, 5),
    "201-500": (201, 500),
    "over 500": (501, COUNTER_MAX),
}

_PAGE_CLASSES = ("data", "index", "xda", "temp_data", "temp_index", "temp_xda")
_TIME_COMPONENTS = (
    """total_act_wait_time lock_wait_time log_buffer_wait_time log_disk_wait_time
    prep_time total_cpu_time pool_read_time pool_write_time direct_read_time direct_write_time
    total_section_sort_time total_section_sort_proc_time wlm_queue_time_total total_routine_time
    total_section_time total_col_time""".split()
)


def recent(statements_df: DataFrame, minutes: int = 60) -> DataFrame:
    """List the statements that entered the cache within ``minutes`` before each poll."""
    is_recent = col("insert_timestamp").between(
        add_minutes("ts", lit(-minutes)), col("ts")
    )
    return deduplicate(
        statements_df.filter(is_recent), sample_key(), "insert_timestamp", "stmt_text"
    )


def overview(statements_df: DataFrame) -> DataFrame:
    """Compute the key read, sort, wait and buffer hit ratios for each dynamic statement."""
    logical_reads = decimal_sum(
        *(f"pool_{page_class}_l_reads" for page_class in _PAGE_CLASSES)
    )
    physical_reads = decimal_sum(
        *(f"pool_{page_class}_p_reads" for page_class in _PAGE_CLASSES)
    )
    return deduplicate(
        statements_df.filter(is_dynamic()).withColumns(
            {"logical": logical_reads, "physical": physical_reads}
        ),
        sample_key(),
        truncate_column("stmt_text", 10),
        "insert_timestamp",
        "rows_read",
        "total_act_time",
        "num_executions",
        quotient("rows_read", "rows_returned").alias("read_per_returned"),
        quotient("rows_returned", "num_executions").alias("returned_per_exec"),
        quotient("total_sorts", "num_executions").alias("sorts_per_exec"),
        integer_percent("total_act_wait_time", "total_act_time").alias("wait_pct"),
        integer_percent("sort_overflows", "total_sorts").alias("sort_overflow_pct"),
        ratio(col("logical") - col("physical"), "logical").alias("buffer_hit_fraction"),
        total("post_threshold_sorts", "post_shrthreshold_sorts").alias(
            "throttled_sorts"
        ),
        ratio("stmt_exec_time", "num_executions").alias("avg_exec_time"),
        "deadlocks",
        "lock_timeouts",
    )


def time_profile(statements_df: DataFrame) -> DataFrame:
    """Split each statement's time into wait and execution, and compute its columnar percentage."""
    return deduplicate(
        statements_df,
        sample_key(),
        ratio("total_act_wait_time", "total_act_time", 4).alias("wait_fraction"),
        (col("total_act_time") - col("total_act_wait_time")).alias("executing_time"),
        percent("total_col_time", "total_section_time").alias("columnar_pct"),
        *_TIME_COMPONENTS,
    )


def sort_memory_usage(statements_df: DataFrame) -> DataFrame:
    """Count each statement's sort memory consumers, and those that spilled or were throttled."""
    consumers = ("sorts", "hash_joins", "hash_grpbys", "col_vector_consumers")
    return deduplicate(
        statements_df,
        sample_key(),
        total(*(f"total_{consumer}" for consumer in consumers)).alias("sort_ops"),
        total("sort_overflows", "hash_join_overflows", "hash_grpby_overflows").alias(
            "overflows"
        ),
        total(*(f"post_threshold_{consumer}" for consumer in consumers)).alias(
            "throttled_ops"
        ),
        "sort_shrheap_top",
        "sort_consumer_shrheap_top",
        "active_sort_consumers_top",
        "num_executions",
        truncate_column("stmt_text", 255),
    )


def reuse_histogram(
    statements_df: DataFrame,
    db_samples_df: DataFrame,
    buckets: Mapping[str, tuple[int, int]] = REUSE_BUCKETS,
) -> DataFrame:
    """Count each poll's DML statements by execution count bucket, and report the cache size.

    A large number of single-use statements indicates that applications send literals instead
    of parameters. Statements outside all ``buckets`` go into a null bucket. Each poll also gets
    a ``total`` row and, if it has a matching database sample, a ``cache size`` row.
    """
    executions = col("num_exec_with_metrics")
    bucket = case_when(
        (executions.between(*bounds), name) for name, bounds in buckets.items()
    )
    is_dml = is_true(col("stmt_type_id").startswith("DML"))
    bucket_counts = [
        struct(
            lit(name).cast("string").alias("bucket"),
            count_if(col("is_dml") & col("bucket").eqNullSafe(name)).alias("amount"),
        )
        for name in [*buckets, None]
    ]
    poll_counts_df = (
        deduplicate(
            statements_df,
            STMT_SAMPLE_KEY,
            is_dml.alias("is_dml"),
            bucket.alias("bucket"),
        )
        .groupBy(*POLL_KEY)
        .agg(array(*bucket_counts).alias("amounts"), count_if("is_dml").alias("total"))
    )
    cache_sizes_df = db_samples_df.groupBy(*POLL_KEY).agg(
        array(min_by("pckcachesz", "member")).alias("size")
    )

    def build_row(name, amount, pct=lit(None).cast("bigint")):
        return struct(
            lit(name).alias("bucket"), amount.alias("amount"), pct.alias("pct")
        )

    non_empty_buckets = F.filter("amounts", lambda entry: entry.amount > 0)
    histogram_rows = concat(
        transform(
            non_empty_buckets,
            lambda e: build_row(e.bucket, e.amount, integer_percent(e.amount, "total")),
        ),
        array(build_row("total", col("total"))),
        transform(
            coalesce("size", array()), lambda pages: build_row("cache size", pages)
        ),
    )
    return poll_counts_df.join(cache_sizes_df, list(POLL_KEY), "left").select(
        *POLL_KEY, inline(histogram_rows)
    )
