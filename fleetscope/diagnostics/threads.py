"""Thread and session activity from database diagnostic dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    row_number,
    split,
)

from fleetscope.diagnostics.dumps import (
    FIELD_SEPARATOR,
    extract_line_matches,
    parse_valid_lines,
    with_application_handle,
)
from fleetscope.functions.counters import increase
from fleetscope.functions.text import or_empty
from fleetscope.functions.times import MICROS_PER_SECOND, micros_between
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.ranking import top_k
from fleetscope.operators.series import with_previous_sample
from fleetscope.sources.schemas import POLL_KEY

# Zero-based indexes of the two fields that identify a cached statement in an activity dump.
_ANCHOR, _STATEMENT = 5, 6


def concurrent_statements(dumps: DataFrame) -> DataFrame:
    """Count sessions per statement in each activity dump and rank by descending count.

    Sessions running the same statement contend for the same cache entry and pages.
    """
    fields = split("line", FIELD_SEPARATOR)
    statement_key = concat_ws(
        ",", or_empty(get(fields, _ANCHOR)), or_empty(get(fields, _STATEMENT))
    )
    # Each dump is a single input row, so its window partition fits in one task.
    rank_window = Window.partitionBy(*POLL_KEY).orderBy(
        desc("sessions"), "statement_key"
    )
    return (
        dumps.filter(col("kind") == "active")
        .select(*POLL_KEY, explode(extract_line_matches("body", "0x.*")).alias("line"))
        .groupBy(*POLL_KEY, statement_key.alias("statement_key"))
        .agg(count("*").alias("sessions"))
        .withColumn("place", row_number().over(rank_window))
    )


def top_cpu(dumps: DataFrame, k: int = 10, max_gap_s: int = 60) -> DataFrame:
    """Return the top ``k`` threads by CPU time between dumps, with their application handles.

    Only consecutive dumps from the same host at most ``max_gap_s`` apart are compared. A decrease
    in CPU time means the thread ID was reused, so the new thread's full CPU time is counted.
    """
    polls = dumps.filter(col("kind") == "threads").select(*POLL_KEY)
    intervals = (
        with_previous_sample(polls, ["hostname"], [])
        .filter(micros_between("previous.ts", "ts") <= max_gap_s * MICROS_PER_SECOND)
        .select(*POLL_KEY, col("previous.ts").alias("previous_ts"))
    )
    current_cpu = (
        parse_valid_lines(dumps, "threads")
        .groupBy(*POLL_KEY, "thread_id")
        .agg(F.max(col("user_ms") + col("sys_ms")).alias("cpu"))
    )
    previous_cpu = current_cpu.withColumnsRenamed(
        {"ts": "previous_ts", "cpu": "previous_cpu"}
    )
    cpu_deltas = lookup_join(
        lookup_join(current_cpu, intervals, POLL_KEY),
        previous_cpu,
        ["hostname", "previous_ts", "thread_id"],
    ).withColumn("cpu_ms", increase("cpu", "previous_cpu"))
    top_threads = top_k(cpu_deltas, POLL_KEY, [desc("cpu_ms"), "thread_id"], k)
    return with_application_handle(
        top_threads, dumps, "thread_id", "application_handle"
    ).select(
        *POLL_KEY, "place", "previous_ts", "thread_id", "cpu_ms", "application_handle"
    )
