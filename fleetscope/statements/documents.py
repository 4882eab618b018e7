"""Argument and time metric reports parsed from the XML documents of cached statements."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)

from fleetscope.functions.xml import parse_well_formed_xml
from fleetscope.operators.joins import broadcast_if_small, lookup_join
from fleetscope.operators.ranking import first_per_group
from fleetscope.operators.rows import deduplicate
from fleetscope.session import checkpoint
from fleetscope.sources.schemas import (
    DB_SAMPLE_KEY,
    POLL_KEY,
    struct_array,
    build_schema,
    strings,
)
from fleetscope.statements.columns import is_dynamic, sample_key


class TimeMetric(NamedTuple):
    """A time metric with its parent metric and occurrence counter."""

    name: str
    parent: str | None = None
    occurrences: str | None = None


TIME_METRICS = (
    TimeMetric("stmt_exec_time"),
    TimeMetric("total_act_wait_time", "stmt_exec_time"),
    TimeMetric("pool_read_time", "total_act_wait_time"),
    TimeMetric("lock_wait_time", "total_act_wait_time", "lock_waits"),
    TimeMetric("log_disk_wait_time", "total_act_wait_time", "log_disk_waits_total"),
    TimeMetric("total_section_proc_time", "stmt_exec_time"),
    TimeMetric(
        "total_section_sort_proc_time", "total_section_proc_time", "total_section_sorts"
    ),
)

_ARGUMENT_FIELD = "max_coord_stmt_exec_time_arg"
_ARGUMENTS_SCHEMA = build_schema(
    struct_array(
        _ARGUMENT_FIELD, strings("stmt_value_index stmt_value_type stmt_value_data")
    )
)


def slowest_run_arguments(statements_df: DataFrame) -> DataFrame:
    """List the argument values from each dynamic statement's slowest execution."""
    args_xml = col("max_coord_stmt_exec_time_args")
    key = [*DB_SAMPLE_KEY, "executable_hex", "stmt_text"]
    with_args_df = statements_df.filter(is_dynamic() & args_xml.isNotNull())
    return (
        deduplicate(with_args_df, sample_key(), "stmt_text", args_xml)
        .select(*key, inline(parse_well_formed_xml(args_xml, _ARGUMENTS_SCHEMA)))
        .select(*key, inline(_ARGUMENT_FIELD))
        .select(
            *key,
            col("stmt_value_index").try_cast("int").alias("arg_index"),
            col("stmt_value_type").alias("arg_type"),
            col("stmt_value_data").alias("arg_data"),
        )
    )


def time_breakdown(
    statements_df: DataFrame, metrics: Sequence[TimeMetric] = TIME_METRICS
) -> DataFrame:
    """Break down the time of each poll's most expensive statement, per member and metric.

    The statement is selected on its counters alone, so only its XML documents are parsed.
    """
    join_key = [*POLL_KEY, "executable_id"]
    top_statement_keys_df = first_per_group(
        statements_df, POLL_KEY, [desc_nulls_last("stmt_exec_time"), "executable_id"]
    ).select(*join_key)
    top_statements_df = lookup_join(
        statements_df,
        broadcast_if_small(checkpoint(top_statement_keys_df)),
        join_key,
        "left_semi",
    )

    element_names = {
        name for metric in metrics for name in (metric.name, metric.occurrences) if name
    }
    parsed_details = parse_well_formed_xml(
        "details", build_schema(strings(" ".join(sorted(element_names))))
    )
    metric_structs = [
        struct(
            lit(metric.name).alias("metric_name"),
            col("executable_hex"),
            lit(metric.parent).cast("string").alias("parent_metric"),
            col(metric.name).try_cast("bigint").alias("time_ms"),
            (col(metric.occurrences) if metric.occurrences else lit(None))
            .try_cast("bigint")
            .alias("occurrences"),
        )
        for metric in metrics
    ]
    metrics_df = (
        deduplicate(top_statements_df, sample_key(), "details")
        .select(*DB_SAMPLE_KEY, "executable_hex", inline(parsed_details))
        .select(*DB_SAMPLE_KEY, inline(array(*metric_structs)))
        .filter(col("time_ms").isNotNull())
    )
    # Window partitions are bounded: one row per metric and member, and member IDs are smallints.
    rank_window = Window.partitionBy(*POLL_KEY).orderBy(
        desc("time_ms"), "metric_name", "member"
    )
    return metrics_df.withColumn("place", row_number().over(rank_window))
