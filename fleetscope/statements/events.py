"""Reports on event monitor records: captured statements and traced executions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    length,
    lit,
    try_sum,
)

from fleetscope.functions.columns import ColumnOrName
from fleetscope.functions.text import truncate_column, join_non_null
from fleetscope.operators.joins import many_to_many_join, lookup_join
from fleetscope.operators.ranking import add_row_number
from fleetscope.operators.rows import deduplicate
from fleetscope.sources.inputs import Selection
from fleetscope.sources.schemas import CAPTURED_EVENT_KEY, EXECUTION_KEY
from fleetscope.sources.store import sql_literal
from fleetscope.statements.columns import executable_hex

# The values of ``record_type``.
CAPTURED_STATEMENT = "PKGCACHE"
CAPTURED_ARGUMENT = "PKGCACHE_ARG"
TRACED_STATEMENT = "ACTIVITYSTMT"
TRACED_METRICS = "ACTIVITY"

TRACE_METRICS = (
    """act_exec_time system_cpu_time user_cpu_time pool_data_l_reads pool_data_p_reads
    pool_index_l_reads pool_index_p_reads""".split()
)


def filter_by_record_type(events: DataFrame, record_type: str) -> DataFrame:
    """Return the records of the given type."""
    return events.filter(col("record_type") == record_type)


def statement_arguments(events: DataFrame, separator: str = " | ") -> DataFrame:
    """Return each captured statement with its argument values concatenated into one string.

    Event ids are reused, so events with the same id and text are merged into one row, in
    timestamp order. Statement records are counted per event before the join to avoid fan-out.
    """
    statements = (
        _distinct_keyed_records(
            events, CAPTURED_STATEMENT, CAPTURED_EVENT_KEY, "stmt_text"
        )
        .groupBy(*CAPTURED_EVENT_KEY, "stmt_text")
        .agg(count("*").alias("records"))
    )
    arguments = _distinct_keyed_records(
        events,
        CAPTURED_ARGUMENT,
        CAPTURED_EVENT_KEY,
        "stmt_value_index",
        "stmt_value_data",
    )
    repeated_values = array_repeat("stmt_value_data", col("records").cast("int"))
    argument_values = expr(
        f"listagg(piece, {sql_literal(separator)}) WITHIN GROUP "
        "(ORDER BY event_timestamp, stmt_value_index NULLS LAST, record_id)"
    )
    return (
        lookup_join(arguments, statements, CAPTURED_EVENT_KEY)
        .withColumn("piece", join_non_null(repeated_values, separator))
        .groupBy("hostname", "event_id", "stmt_text")
        .agg(
            F.sum("records").alias("argument_count"),
            argument_values.alias("argument_values"),
        )
    )


def trace_summary(events: DataFrame) -> DataFrame:
    """Sum the metrics of traced executions per host and statement, ranked by execution time.

    An execution counts once per metrics record, or once if it has none. Metrics are aggregated
    per execution before the join, so duplicate join keys cause no fan-out.
    """
    metrics = (
        _distinct_keyed_records(events, TRACED_METRICS, EXECUTION_KEY, *TRACE_METRICS)
        .groupBy(*EXECUTION_KEY)
        .agg(count("*").alias("records"), *(try_sum(m).alias(m) for m in TRACE_METRICS))
    )
    statements = deduplicate(
        filter_by_record_type(events, TRACED_STATEMENT),
        ["record_id", *EXECUTION_KEY],
        executable_hex(),
        truncate_column("stmt_text", 200),
    )
    sum_columns = [f"sum_{metric}" for metric in TRACE_METRICS]
    statement_totals = (
        lookup_join(statements, metrics, EXECUTION_KEY, "left")
        .groupBy("hostname", "executable_hex")
        .agg(
            F.min("stmt_text").alias("stmt_text"),
            F.sum(coalesce("records", lit(1))).alias("num_execs"),
            *(
                try_sum(metric).alias(name)
                for metric, name in zip(TRACE_METRICS, sum_columns)
            ),
        )
    )
    order_by = [desc_nulls_last("sum_act_exec_time"), asc_nulls_last("executable_hex")]
    return add_row_number(statement_totals, ["hostname"], order_by, "place").select(
        "hostname",
        "executable_hex",
        col("place").cast("int"),
        "stmt_text",
        "num_execs",
        *sum_columns,
    )


def find_executions(events: DataFrame, selection: Selection) -> DataFrame:
    """Find the traced executions of the statements that match ``selection`` by text or by id.

    The result has what is needed to explain an execution: its key, and whether actual row
    counts were recorded for it.
    """
    filtered_events = selection.narrow(events)
    statements = _distinct_keyed_records(
        filtered_events,
        TRACED_STATEMENT,
        EXECUTION_KEY,
        executable_hex(),
        truncate_column("stmt_text", 50),
    ).withColumnRenamed("record_id", "statement_record_id")
    activities = _distinct_keyed_records(
        events,
        TRACED_METRICS,
        EXECUTION_KEY,
        "time_completed",
        truncate_column("appl_name", 20),
        length("section_actuals").alias("actuals_bytes"),
    )
    return many_to_many_join(statements, activities, EXECUTION_KEY).select(
        "statement_record_id",
        col("record_id").alias("activity_record_id"),
        "hostname",
        truncate_column("appl_id", 28),
        "uow_id",
        "activity_id",
        "time_completed",
        "appl_name",
        "actuals_bytes",
        "executable_hex",
        "stmt_text",
    )


def _distinct_keyed_records(
    events: DataFrame, record_type: str, join_key: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the distinct records of a type, dropping those with a null in the join key."""
    joinable_records = filter_by_record_type(events, record_type).dropna(
        subset=list(join_key)
    )
    return deduplicate(joinable_records, ["record_id", *join_key], *columns)
