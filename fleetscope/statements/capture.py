"""Persist slow statements and their arguments beyond the event monitor's retention period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetscope.functions.columns import or_zero
from fleetscope.functions.times import day_of
from fleetscope.operators.joins import lookup_join
from fleetscope.sources.schemas import (
    CAPTURED_EVENT_KEY,
    MONITOR_EVENTS,
    dates,
    select_fields,
    build_schema,
)
from fleetscope.sources.store import TableLayout, Store, build_partition_filter
from fleetscope.statements.columns import executable_hex
from fleetscope.statements.events import (
    CAPTURED_ARGUMENT,
    CAPTURED_STATEMENT,
    filter_by_record_type,
)

SLOW_THRESHOLD_MS = 100_000


def _build_layout(*columns: str) -> TableLayout:
    event_schema = select_fields(
        MONITOR_EVENTS, "record_id", *CAPTURED_EVENT_KEY, *columns
    )
    return TableLayout(
        build_schema(event_schema, dates("dt")),
        partition_by=["dt"],
        sort_by=["event_timestamp"],
    )


STATEMENT_LAYOUT = _build_layout(
    "executable_id",
    "stmt_text",
    "stmt_type_id",
    "section_env",
    "stmt_exec_time",
    "max_coord_stmt_exec_time",
)
ARGUMENT_LAYOUT = _build_layout("stmt_value_index", "stmt_value_data")


def slow_statements(
    events_df: DataFrame, slow_ms: int = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Return the distinct captured statements that ran longer than ``slow_ms``."""
    slow_df = filter_by_record_type(events_df, CAPTURED_STATEMENT).filter(
        col("stmt_exec_time") > slow_ms
    )
    return _prepare_for_storage(slow_df, STATEMENT_LAYOUT)


def captured_arguments(events_df: DataFrame) -> DataFrame:
    """Return the distinct argument records that have an ``event_id`` to join to a statement."""
    arguments_df = filter_by_record_type(events_df, CAPTURED_ARGUMENT).filter(
        col("event_id").isNotNull()
    )
    return _prepare_for_storage(arguments_df, ARGUMENT_LAYOUT)


def event_date_filter(events_df: DataFrame) -> Column:
    """Return a partition filter that matches the event dates in ``events_df``."""
    return build_partition_filter(
        events_df.select(day_of("event_timestamp").alias("dt")), ["dt"]
    )


class SlowStatementLog:
    """A pair of tables that store slow statements and only those statements' arguments."""

    def __init__(self, store: Store, slow_ms: int = SLOW_THRESHOLD_MS):
        self.slow_ms = slow_ms
        self.statements = store.table("slow_statements", STATEMENT_LAYOUT)
        self.arguments = store.table("slow_statement_arguments", ARGUMENT_LAYOUT)

    def capture(self, events_df: DataFrame) -> None:
        """Append new slow statements from ``events_df``, then the arguments of stored statements.

        This write order prevents orphaned arguments, even if the job is interrupted.
        """
        date_filter = event_date_filter(events_df)
        self.statements.append_new(
            slow_statements(events_df, self.slow_ms), ["record_id"], date_filter
        )
        statement_keys_df = (
            self.statements.read()
            .filter(date_filter)
            .select(*CAPTURED_EVENT_KEY)
            .distinct()
        )
        matched_args_df = lookup_join(
            captured_arguments(events_df),
            statement_keys_df,
            CAPTURED_EVENT_KEY,
            "left_semi",
        )
        self.arguments.append_new(matched_args_df, ["record_id"], date_filter)

    def overview(self) -> DataFrame:
        """List the stored statements, each with its number of stored arguments."""
        argument_counts_df = self.arguments.read().groupBy(*CAPTURED_EVENT_KEY).count()
        return lookup_join(
            self.statements.read(), argument_counts_df, CAPTURED_EVENT_KEY, "left"
        ).select(
            "record_id",
            *CAPTURED_EVENT_KEY,
            executable_hex(),
            "stmt_text",
            "stmt_exec_time",
            "max_coord_stmt_exec_time",
            or_zero("count").alias("argument_rows"),
        )


def _prepare_for_storage(df: DataFrame, layout: TableLayout) -> DataFrame:
    with_date_df = df.withColumn("dt", day_of("event_timestamp"))
    return with_date_df.select(*layout.schema.names).distinct()
