"""Load jobs that read input tables from a data directory and write to a scratch store."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetscope.functions.times import day_of, timestamp_literal
from fleetscope.loading.files import export_table
from fleetscope.loading.latest import LatestCounters
from fleetscope.operators.rows import union_by_name
from fleetscope.session import run_concurrently, new_scratch_path
from fleetscope.sources import schemas
from fleetscope.sources.inputs import read_input
from fleetscope.sources.store import TableLayout, Store
from fleetscope.statements.events import (
    TRACE_METRICS,
    TRACED_METRICS,
    filter_by_record_type,
)

SECOND_LOAD_START = datetime(2025, 2, 1)


def upsert_latest_table_counters(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Upsert the table samples in two deliveries, keeping one row per table object."""
    samples = read_input(spark, data_dir, "table_samples")
    latest_counters = LatestCounters(Store.scratch(spark, "latest_counters"))
    is_first_delivery = col("received_at") < timestamp_literal(split_at)
    latest_counters.upsert(samples.filter(is_first_delivery), delivery=1)
    latest_counters.upsert(samples.filter(~is_first_delivery), delivery=2)
    return latest_counters.changes(delivery=2)


def purge_old_activities(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 12), days: int = 60
) -> DataFrame:
    """Load monitor events, delete those completed before the retention cutoff, return the rest."""
    layout = TableLayout(
        schemas.build_schema(schemas.MONITOR_EVENTS, schemas.dates("dt")), ["dt"]
    )
    events_table = Store.scratch(spark, "purge").table("monitor_events", layout)
    events = read_input(spark, data_dir, "monitor_events")
    events_table.append(events.withColumn("dt", day_of("event_timestamp")))
    events_table.delete(day_of("time_completed") < lit(as_of - timedelta(days=days)))
    return events_table.read().select(
        "record_id",
        "hostname",
        "record_type",
        "event_timestamp",
        "time_completed",
        "appl_id",
        "act_exec_time",
    )
