"""Column expressions shared by the statement reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetscope.functions.columns import ColumnOrName
from fleetscope.sources.schemas import DB_SAMPLE_KEY


def executable_hex() -> Column:
    """Return the binary ID of a cached statement as hex, which preserves its sort order."""
    return F.hex("executable_id").alias("executable_hex")


def sample_key() -> list[ColumnOrName]:
    """Return the columns that identify a statement sample in a report."""
    return [*DB_SAMPLE_KEY, executable_hex()]


def is_dynamic() -> Column:
    """Return whether a statement is dynamic SQL (prepared at run time) rather than static."""
    return col("section_type") == "D"


def is_select() -> Column:
    """Return whether a statement is a SELECT query."""
    return col("stmt_type_id").startswith("DML, Select")
