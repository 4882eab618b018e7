"""Streaming ingestion of audit records into the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetscope.audit import steps
from fleetscope.audit.layers import RAW_RECORDS, Layer, Quarantine
from fleetscope.audit.records import RECORD_KEY, RUN_CATEGORY, parse
from fleetscope.audit.rules import RuleBook
from fleetscope.audit.runs import RunSet, run_date
from fleetscope.operators.joins import broadcast_if_small, lookup_join
from fleetscope.session import checkpoint, run_concurrently
from fleetscope.sources.schemas import RUN_KEY, RUN_FIELDS, bigints, dates, build_schema
from fleetscope.sources.store import TableLayout, Store

_EVENT_KEY = (*RUN_CATEGORY, "event_id")
_VERSIONS_LAYOUT = TableLayout(
    build_schema(
        RUN_FIELDS, bigints("category_id event_id file_offset"), dates("run_date")
    ),
    partition_by=["run_date"],
)


class AuditStream:
    """Loads records into the warehouse incrementally, with the same result as one batch load.

    In some categories a record supersedes those of the same event at lower offsets, even if it
    is then filtered out. The offsets of such events are tracked in ``audit_event_versions``, so
    that a superseded record is deleted if already published and skipped if it arrives late.
    ``record_no`` is not assigned here, as that requires a complete file.

    ``read_runs`` is called for each batch, so runs may be added while the stream is running.
    Records of an unregistered run are buffered in ``audit_waiting`` until a batch finds the run.
    """

    def __init__(
        self, store: Store, rules: RuleBook, read_runs: Callable[[], DataFrame]
    ):
        rules.validate(store.spark)
        self.spark = store.spark
        self.rules = rules
        self.read_runs = read_runs
        self.warehouse = Layer(store, rules, "warehouse")
        self.quarantine = Quarantine(store)
        self.waiting = store.table("audit_waiting", RAW_RECORDS)
        self.versions = store.table("audit_event_versions", _VERSIONS_LAYOUT)

    def handle(self, batch: DataFrame, _batch_id: int) -> None:
        """Quarantine the malformed records of a micro-batch and publish the rest."""
        incoming = steps.categorised(batch, self.rules).withColumn(
            "run_date", run_date()
        )
        pending = self.waiting.conform(incoming).union(self.waiting.read())
        runs = RunSet.among(
            self.read_runs(), checkpoint(pending.select(*RUN_KEY).distinct())
        )
        filtered = runs.select(pending, "suffix").filter(~self.rules.is_noise())
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.take_from(filtered, runs),
                lambda: self._publish(filtered, runs),
            ],
        )
        unmatched = lookup_join(
            self.waiting.conform(incoming), runs.keys(), RUN_KEY, "left_anti"
        )
        self.waiting.delete_keys(runs.keys(), runs.days())
        self.waiting.append_new(unmatched.distinct(), RECORD_KEY)

    def read(self) -> DataFrame:
        """Return the current warehouse rows."""
        return self.warehouse.read()

    def _publish(self, records: DataFrame, runs: RunSet) -> None:
        parsed = checkpoint(parse(records.distinct()))
        date_filter = runs.days()
        versioned = parsed.filter(self.rules.category_is(lambda c: c.replaces_events))
        superseded_keys = broadcast_if_small(
            checkpoint(self._replaced(versioned, date_filter))
        )
        tables = [
            c.tables["warehouse"] for c in self.rules.categories if c.replaces_events
        ]
        self.warehouse.table.delete_keys(
            superseded_keys, date_filter & col("table_name").isin(tables)
        )
        current = lookup_join(parsed, superseded_keys, RECORD_KEY, "left_anti")
        self.warehouse.add(steps.staged(current, self.rules), date_filter)

    def _replaced(self, incoming: DataFrame, date_filter: Column) -> DataFrame:
        """Store the ``incoming`` versions; return the keys of their events' superseded records."""
        self.versions.append_new(
            self.versions.conform(incoming), RECORD_KEY, date_filter
        )
        event_keys = broadcast_if_small(incoming.select(*_EVENT_KEY).distinct())
        stored_versions = lookup_join(
            self.versions.read().filter(date_filter),
            event_keys,
            _EVENT_KEY,
            "left_semi",
        )
        latest_offsets = stored_versions.groupBy(*_EVENT_KEY).agg(
            F.max("file_offset").alias("last_offset")
        )
        is_superseded = col("file_offset") < col("last_offset")
        return (
            lookup_join(stored_versions, latest_offsets, _EVENT_KEY)
            .filter(is_superseded)
            .select(*RECORD_KEY)
        )
