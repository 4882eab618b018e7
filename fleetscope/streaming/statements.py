"""Streaming join of slow statements with their arguments from event monitor records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetscope.operators.joins import many_to_many_join, lookup_join
from fleetscope.session import run_concurrently
from fleetscope.sources.schemas import (
    CAPTURED_EVENT_KEY,
    MONITOR_EVENTS,
    bigints,
    dates,
    select_fields,
    build_schema,
)
from fleetscope.sources.store import TableLayout, Store
from fleetscope.statements import capture

_PAIR_KEY = ("statement_record_id", "argument_record_id")
_DETAIL_COLUMNS = (
    *CAPTURED_EVENT_KEY,
    "stmt_exec_time",
    "stmt_text",
    "stmt_value_index",
    "stmt_value_data",
)
_PAIRS_LAYOUT = TableLayout(
    build_schema(
        bigints(" ".join(_PAIR_KEY)),
        select_fields(MONITOR_EVENTS, *_DETAIL_COLUMNS),
        dates("dt"),
    ),
    partition_by=["dt"],
)


class SlowStatementStream:
    """Appends each (slow statement, argument) pair to ``slow_statement_pairs``.

    Either side may arrive first and the other arbitrarily late, so both are stored. They share
    their event timestamp, so a batch only has to read the date partitions of its own events.
    """

    def __init__(
        self, store: Store, slow_threshold_ms: int = capture.SLOW_THRESHOLD_MS
    ):
        self.spark = store.spark
        self.slow_ms = slow_threshold_ms
        self.statements = store.table(
            "arrived_slow_statements", capture.STATEMENT_LAYOUT
        )
        self.arguments = store.table("arrived_arguments", capture.ARGUMENT_LAYOUT)
        self.pairs = store.table("slow_statement_pairs", _PAIRS_LAYOUT)

    def handle(self, batch: DataFrame, _batch_id: int) -> None:
        """Store the records of a micro-batch and append the newly matched pairs."""
        date_filter = capture.event_date_filter(batch)
        statements = capture.slow_statements(batch, self.slow_ms)
        arguments = capture.captured_arguments(batch)
        run_concurrently(
            self.spark,
            [
                lambda: self.statements.append_new(
                    statements, ["record_id"], date_filter
                ),
                lambda: self.arguments.append_new(
                    arguments, ["record_id"], date_filter
                ),
            ],
        )
        join_key = [*CAPTURED_EVENT_KEY, "dt"]
        batch_keys = batch.select(*CAPTURED_EVENT_KEY).dropna().distinct()
        stored_statements, stored_arguments = (
            lookup_join(
                table.read().filter(date_filter),
                batch_keys,
                CAPTURED_EVENT_KEY,
                "left_semi",
            )
            for table in (self.statements, self.arguments)
        )
        pairs = many_to_many_join(
            stored_arguments.withColumnRenamed("record_id", "argument_record_id"),
            stored_statements.withColumnRenamed("record_id", "statement_record_id"),
            join_key,
        )
        self.pairs.append_new(self.pairs.conform(pairs), _PAIR_KEY, date_filter)

    def read(self) -> DataFrame:
        """Return all stored pairs."""
        return self.pairs.read().drop("dt")
