"""String expressions for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    substring,
    when,
)

from fleetscope.functions.columns import ColumnOrName


def truncate_column(name: str, width: int) -> Column:
    """Truncate column ``name`` to ``width`` characters, keeping its name."""
    return substring(name, 1, width).alias(name)


def or_empty(text: ColumnOrName) -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce(text, lit(""))


def pad_left(text: ColumnOrName, width: Column | int, fill: str = " ") -> Column:
    """Left-pad ``text`` to at least ``width`` characters; unlike ``lpad``, this never truncates."""
    return lpad(text, greatest(length(text), lit(width)), fill)


def join_non_null(array_col: Column, separator: str = "") -> Column:
    """Concatenate the non-null strings in an array, or return null if there are none."""
    return when(array_max(array_col).isNotNull(), array_join(array_col, separator))
