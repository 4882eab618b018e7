"""Top-k rankings of each poll's statements by various metrics.

Every ranking sorts nulls last and breaks ties by statement id and member, so it is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    greatest,
    length,
    lit,
    when,
)

from fleetscope.functions.arithmetic import (
    percent,
    quotient,
    ratio,
    total,
    integer_percent,
    decimal_sum,
)
from fleetscope.functions.columns import or_zero
from fleetscope.functions.text import truncate_column
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.ranking import top_k
from fleetscope.operators.rows import deduplicate, union_by_name
from fleetscope.sources.schemas import DB_SAMPLE_KEY, POLL_KEY
from fleetscope.statements.columns import (
    executable_hex,
    is_dynamic,
    is_select,
    sample_key,
)
from fleetscope.statements.events import CAPTURED_STATEMENT, filter_by_record_type

# Maps each percentage column to its source counter.
RESOURCE_SHARE_COLUMNS = {
    "pct_rows_read": "rows_read",
    "pct_cpu": "total_cpu_time",
    "pct_exec_time": "stmt_exec_time",
    "pct_sort_time": "total_section_sort_time",
    "pct_executions": "num_executions",
}

_RANKED_ENTRY_COLUMNS = (*DB_SAMPLE_KEY, "executable_hex", "place")
_RANKING_COLUMNS = (*POLL_KEY, "ranking", "place", "member", "executable_hex")


def resource_consumers(
    statements: DataFrame, min_pct: int = 10, k: int = 20
) -> DataFrame:
    """List the dynamic statements that use more than ``min_pct`` of any resource in a poll."""
    counters = list(RESOURCE_SHARE_COLUMNS.values())
    dynamic = deduplicate(
        statements.filter(is_dynamic()),
        sample_key(),
        truncate_column("stmt_text", 300),
        *counters,
    )
    above_threshold = _with_shares(dynamic, RESOURCE_SHARE_COLUMNS).filter(
        greatest(*RESOURCE_SHARE_COLUMNS) > min_pct
    )
    return _top_k_statements(
        above_threshold, POLL_KEY, desc_nulls_last("rows_read"), k
    ).select(
        *_RANKED_ENTRY_COLUMNS,
        "stmt_text",
        *counters,
        *RESOURCE_SHARE_COLUMNS,
        ratio("stmt_exec_time", "num_executions").alias("avg_exec_time"),
    )


def temp_space_consumers(statements: DataFrame, k: int = 20) -> DataFrame:
    """List each poll's top ``k`` dynamic statements by temporary page reads.

    Every denominator is incremented by 1, so an unused resource yields shares of 0.
    """
    temp_reads = total(
        "pool_temp_data_l_reads", "pool_temp_xda_l_reads", "pool_temp_index_l_reads"
    )
    dynamic = deduplicate(
        statements.filter(is_dynamic()),
        sample_key(),
        "insert_timestamp",
        "stmt_text",
        temp_reads.alias("temp_reads"),
        *RESOURCE_SHARE_COLUMNS.values(),
    )
    top_consumers = _top_k_statements(
        dynamic, POLL_KEY, desc_nulls_last("temp_reads"), k
    )
    share_columns = {"pct_temp": "temp_reads", **RESOURCE_SHARE_COLUMNS}
    return _with_shares(top_consumers, share_columns, among=dynamic, offset=1).select(
        *_RANKED_ENTRY_COLUMNS,
        "insert_timestamp",
        "stmt_text",
        "temp_reads",
        "pct_temp",
        *RESOURCE_SHARE_COLUMNS.values(),
        *RESOURCE_SHARE_COLUMNS,
        ratio("stmt_exec_time", decimal_sum("num_executions") + 1).alias(
            "avg_exec_time"
        ),
    )


def execution_outliers(
    statements: DataFrame, factor: int = 5, k: int = 10
) -> DataFrame:
    """List each member's ``k`` slowest statements with a max-to-mean time ratio above ``factor``.

    A high ratio suggests skewed data or a plan that suits only some argument values.
    """
    with_metrics = statements.filter(
        (col("num_exec_with_metrics") > 0) & (col("total_act_time") > 0)
    ).withColumn("avg_act_time", quotient("total_act_time", "num_exec_with_metrics"))
    max_to_avg_ratio = quotient(
        "max_coord_stmt_exec_time", decimal_sum("avg_act_time") + 1
    )
    report_columns = [
        "num_exec_with_metrics",
        "total_act_time",
        "avg_act_time",
        "max_coord_stmt_exec_time",
        "stmt_text",
    ]
    outliers = deduplicate(
        with_metrics.filter(max_to_avg_ratio > factor), sample_key(), *report_columns
    )
    return _top_k_statements(outliers, DB_SAMPLE_KEY, desc("avg_act_time"), k).select(
        *_RANKED_ENTRY_COLUMNS, *report_columns
    )


def top_cpu_and_io(statements: DataFrame, k: int = 5) -> DataFrame:
    """List each poll's top ``k`` statements by CPU time and top ``k`` by I/O time."""
    io_time = total(
        "pool_read_time", "pool_write_time", "direct_read_time", "direct_write_time"
    )
    report_columns = ["stmt_exec_time", "num_executions", "stmt_text"]
    timings = deduplicate(
        statements,
        sample_key(),
        quotient("total_cpu_time", lit(1000)).alias("cpu"),
        io_time.alias("io"),
        *report_columns,
    )
    ranked = _build_rankings(
        timings, {name: desc_nulls_last(name) for name in ("cpu", "io")}, k
    )
    time_ms = when(col("ranking") == "cpu", col("cpu")).otherwise(col("io"))
    return ranked.select(*_RANKING_COLUMNS, time_ms.alias("time_ms"), *report_columns)


def efficiency_rankings(statements: DataFrame, k: int = 10) -> DataFrame:
    """Rank each poll's statements by fewest and most rows read per row returned, and by velocity.

    Velocity is the percentage of a statement's time spent processing rather than waiting.
    """
    read_efficiency = when(or_zero("rows_returned") == 0, 0).otherwise(
        quotient("rows_read", "rows_returned")
    )
    velocity = when(or_zero("total_act_time") == 0, 100).otherwise(
        integer_percent(
            col("total_act_time") - col("total_act_wait_time"), "total_act_time"
        )
    )
    report_columns = [
        "rows_read",
        "rows_returned",
        "total_act_time",
        "total_act_wait_time",
        "stmt_text",
    ]
    efficiency_metrics = deduplicate(
        statements,
        sample_key(),
        read_efficiency.alias("read_efficiency"),
        velocity.alias("velocity"),
        *report_columns,
    )
    sort_orders = {
        "fewest_reads": asc_nulls_last("read_efficiency"),
        "most_reads": desc_nulls_last("read_efficiency"),
        "lowest_velocity": asc_nulls_last("velocity"),
    }
    ranked = _build_rankings(efficiency_metrics, sort_orders, k)
    return ranked.select(
        *_RANKING_COLUMNS, "read_efficiency", "velocity", *report_columns
    )


def tuning_candidates(
    statements: DataFrame,
    events: DataFrame,
    cached_limit: int = 10,
    captured_limit: int = 2,
) -> DataFrame:
    """Select candidate queries for plan review.

    These are the ``cached_limit`` slowest on average in each member's cache, and the
    ``captured_limit`` slowest individual executions per host for which the monitor captured the
    compiled plan.
    """
    executed = statements.filter(
        is_select() & is_dynamic() & (col("num_exec_with_metrics") > 0)
    )
    mean_time = quotient("total_act_time", "num_exec_with_metrics").alias("time_ms")
    slowest_first = desc_nulls_last("time_ms")
    cached_candidates = _top_k_statements(
        deduplicate(executed, sample_key(), mean_time, "stmt_text"),
        DB_SAMPLE_KEY,
        slowest_first,
        cached_limit,
    ).withColumn("origin", lit("cache"))

    executions = deduplicate(
        filter_by_record_type(events, CAPTURED_STATEMENT).filter(
            is_select() & (length("section_env") > 0)
        ),
        ["record_id"],
        "hostname",
        col("event_timestamp").alias("ts"),
        executable_hex(),
        col("max_coord_stmt_exec_time").alias("time_ms"),
        "stmt_text",
    )
    captured_candidates = top_k(
        executions, ["hostname"], [slowest_first, "record_id"], captured_limit
    ).withColumn("origin", lit("captured"))
    return cached_candidates.unionByName(
        captured_candidates, allowMissingColumns=True
    ).select(
        "origin", *DB_SAMPLE_KEY, "place", "executable_hex", "time_ms", "stmt_text"
    )


def _top_k_statements(
    statements: DataFrame, partition_by: Sequence[str], order_by: Column, k: int
) -> DataFrame:
    return top_k(statements, partition_by, [order_by, "executable_hex", "member"], k)


def _build_rankings(
    statements: DataFrame, sort_orders: Mapping[str, Column], k: int
) -> DataFrame:
    return union_by_name(
        _top_k_statements(statements, POLL_KEY, order_by, k).withColumn(
            "ranking", lit(name)
        )
        for name, order_by in sort_orders.items()
    )


def _with_shares(
    statements: DataFrame,
    share_columns: Mapping[str, str],
    among: DataFrame | None = None,
    offset: int = 0,
) -> DataFrame:
    """Add each counter as a percentage of its poll total, with ``offset`` added to the total."""
    population = statements if among is None else among
    totals = population.groupBy(*POLL_KEY).agg(
        *(
            (F.sum(decimal_sum(counter)) + offset).alias(name)
            for name, counter in share_columns.items()
        )
    )
    return lookup_join(statements, totals, POLL_KEY).withColumns(
        {name: percent(counter, name) for name, counter in share_columns.items()}
    )
