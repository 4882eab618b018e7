"""Reports computed solely from the history tables.

The history truncates names, so each series is identified by the full key stored alongside them.
A decrease in a counter is treated as a counter reset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from fleetscope.functions.arithmetic import integer_percent, decimal_sum
from fleetscope.functions.counters import increase
from fleetscope.functions.times import micros_between, period_start
from fleetscope.history.tables import History
from fleetscope.operators.series import with_previous_sample
from fleetscope.sources.inputs import NO_FILTER, Selection
from fleetscope.sources.schemas import MEMBER, TABLE_OBJECT_KEY

TABLE_ACTIVITY = (
    """rows_read rows_inserted rows_updated rows_deleted table_scans lock_wait_time
    lock_wait_time_global lock_waits lock_escals lock_escals_global stats_rows_modified
    overflow_accesses overflow_creates""".split()
)
DATABASE_ACTIVITY = (
    """total_app_commits total_app_rollbacks total_act_time total_act_wait_time
    lock_wait_time log_buffer_wait_time total_extended_latch_wait_time deadlocks lock_timeouts
    lock_escals""".split()
)


def table_activity(history: History, selection: Selection = NO_FILTER) -> DataFrame:
    """Sum each counter's increase per host, table and day, across all members and partitions.

    ``intervals`` counts the samples that have a previous sample, and ``decreases`` counts the
    intervals in which any counter decreased.
    """
    lagged = _with_previous_sample(
        history, "tables", TABLE_OBJECT_KEY, TABLE_ACTIVITY, selection
    )
    decreased = reduce(
        or_, (col(name) < col(f"previous.{name}") for name in TABLE_ACTIVITY)
    )
    return (
        lagged.filter(col("previous").isNotNull())
        .groupBy("hostname", "tabname", "dt")
        .agg(
            count("*").alias("intervals"),
            count_if(decreased).alias("decreases"),
            *map(_total_increase, TABLE_ACTIVITY),
        )
    )


def database_health(
    history: History, intervals_s: Sequence[int], selection: Selection = NO_FILTER
) -> DataFrame:
    """Report workload, waits, restarts and backup age per host and window, for each window size."""
    lagged = _with_previous_sample(
        history,
        "database",
        MEMBER,
        [*DATABASE_ACTIVITY, "db_conn_time", "last_backup"],
        selection,
    )
    return (
        lagged.withColumn("interval_s", explode(lit(list(dict.fromkeys(intervals_s)))))
        .withColumn("window_start", period_start("ts", col("interval_s")))
        .groupBy("interval_s", "hostname", "window_start")
        .agg(
            count("*").alias("samples"),
            count_if(col("db_conn_time") > col("previous.db_conn_time")).alias(
                "restarts"
            ),
            *map(_total_increase, DATABASE_ACTIVITY),
            integer_percent(
                *map(_total_increase, ("total_act_wait_time", "total_act_time"))
            ).alias("wait_pct"),
            F.max(micros_between("last_backup", "ts")).alias("max_backup_age_us"),
        )
    )


def _with_previous_sample(
    history: History,
    family: str,
    keys: Sequence[str],
    columns: Sequence[str],
    selection: Selection,
) -> DataFrame:
    """Return the selected samples with their ``previous`` sample, which may predate the range."""
    samples = Selection(selection.hosts, before=selection.before).narrow(
        history.by_origin(family)
    )
    if selection.before:
        samples = samples.filter(col("dt") <= lit(selection.before.date()))
    lagged = with_previous_sample(
        samples.select(*keys, "ts", "dt", *columns), keys, columns
    )
    return selection.of_polls().narrow(lagged)


def _total_increase(counter: str) -> Column:
    return F.sum(decimal_sum(increase(counter, f"previous.{counter}"))).alias(counter)
