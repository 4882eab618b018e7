"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def identifier(name: str) -> str:
    """Quote ``name`` with backticks so dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the result of the first ``(condition, result)`` pair whose condition is true."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def translate_code(code: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``code`` in ``mapping``, whose values are literals or columns; null if not found."""
    code = as_column(code)
    return case_when((code == key, value) for key, value in mapping.items())


def grade(
    value: ColumnOrName, upper_bounds: Mapping[int, Any], default_label: Any = None
) -> Column:
    """Bucket ``value`` by inclusive upper bounds and return the bucket's label.

    Values above the highest bound get ``default_label``. Null input returns null.
    """
    value = as_column(value)
    cases = [(value <= bound, upper_bounds[bound]) for bound in sorted(upper_bounds)]
    return case_when([*cases, (value.isNotNull(), default_label)])


def is_true(condition: Column) -> Column:
    """Return ``condition``, replacing null with false."""
    return coalesce(condition, lit(False))


def or_zero(value: ColumnOrName) -> Column:
    """Return ``value``, replacing null with 0."""
    return coalesce(value, lit(0))
