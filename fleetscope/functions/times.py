"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time
zone, which shifts timestamps in a daylight-saving gap. These expressions are timezone-independent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    regexp_replace,
    rpad,
    substring,
    translate,
    try_add,
    try_multiply,
    when,
)

from fleetscope.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of ``timestamp``."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, period_s: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned period of ``period_s`` seconds."""
    period_us = lit(period_s).cast("bigint") * MICROS_PER_SECOND
    offset_us = pmod(
        micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp), period_us
    )
    return as_column(timestamp) - expr("INTERVAL '0.000001' SECOND") * offset_us


def format_dotted_timestamp(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` in the database's native format, ``yyyy-MM-dd-HH.mm.ss.SSSSSS``."""
    text = as_column(timestamp).cast("string")
    fraction = rpad(substring(text, 21, 6), 6, "0")
    return concat(translate(substring(text, 1, 19), " :", "-."), lit("."), fraction)


def parse_dotted_timestamp(text: Column) -> Column:
    """Parse the format produced by ``format_dotted_timestamp``, returning null if invalid.

    Fractional seconds are optional.
    """
    pattern = r"\A(\d{4}-\d\d-\d\d)-(\d\d)\.(\d\d)\.(\d\d(?:\.\d{1,6})?)\z"
    iso_text = when(text.rlike(pattern), regexp_replace(text, pattern, "$1 $2:$3:$4"))
    return iso_text.try_cast("timestamp_ntz")


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the time of day as ``HH:mm:ss``."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def add_minutes(timestamp: ColumnOrName, minutes: Column) -> Column:
    """Add an integer number of ``minutes`` to ``timestamp``, returning null on overflow."""
    return try_add(
        as_column(timestamp), try_multiply(expr("INTERVAL '1' MINUTE"), minutes)
    )
