"""Parse tabular text dumps into typed rows.

Lines are delimited by line feeds, and fields by spaces or tabs. A data line starts with an
address, ``0x...``, in its first column; header, separator and total lines do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regexp_extract_all, split

from fleetscope.functions.columns import ColumnOrName
from fleetscope.operators.joins import lookup_join
from fleetscope.sources.schemas import POLL_KEY

FIELD_SEPARATOR = r"[ \t]++"
_FIELD_PATTERNS = {"string": r"[^ \t\n]++", "bigint": r"\d{1,18}+(?![^ \t\n])"}

# Names and types of the fields that follow the address, by dump kind.
LAYOUTS = {
    "latches": {
        "holder": "bigint",
        "waiter": "bigint",
        "source_file": "string",
        "source_line": "string",
        "latchtype": "string",
        "hold_count": "string",
    },
    "agents": {
        "handle": "bigint",
        "node": "string",
        "thread_id": "bigint",
        "state": "string",
    },
    "threads": {
        "thread_id": "bigint",
        "name": "string",
        "user_ms": "bigint",
        "sys_ms": "bigint",
    },
}


def extract_line_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return an array of the matches of ``pattern`` at the start of each line of ``text``."""
    return regexp_extract_all(text, lit(f"(?md)^{pattern}"), 0)


def parse_valid_lines(dumps: DataFrame, kind: str) -> DataFrame:
    """Return ``hostname``, ``ts`` and the parsed fields of each data line in ``kind`` dumps.

    Lines that are truncated or have an invalid numeric field are skipped.
    """
    layout = LAYOUTS[kind]
    pattern = FIELD_SEPARATOR.join(
        [
            r"0x[^ \t\n]*+",
            *(_FIELD_PATTERNS[data_type] for data_type in layout.values()),
        ]
    )
    fields = [
        col("fields")[position].cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(layout.items(), start=1)
    ]
    return (
        dumps.filter(col("kind") == kind)
        .select(*POLL_KEY, explode(extract_line_matches("body", pattern)).alias("line"))
        .select(*POLL_KEY, split("line", FIELD_SEPARATOR).alias("fields"))
        .select(*POLL_KEY, *fields)
    )


def with_application_handle(
    df: DataFrame, dumps: DataFrame, thread_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the application handle of the thread in ``thread_col``.

    Uses the thread's lowest handle in the agents dump of the same poll, or null if unmatched.
    """
    handles = (
        parse_valid_lines(dumps, "agents")
        .groupBy(*POLL_KEY, col("thread_id").alias(thread_col))
        .agg(F.min("handle").alias(output_col))
    )
    return lookup_join(df, handles, [*POLL_KEY, thread_col], "left")
