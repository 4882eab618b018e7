"""Exact arithmetic on integer counters.

Database monitors truncate quotients toward zero instead of rounding, and counters can approach
2^63, where doubles lose precision. This module therefore uses integer arithmetic. A null operand,
division by zero or overflow returns null, so a single bad sample never fails a job.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_add, when

from fleetscope.functions.columns import ColumnOrName, as_column

_WIDE_DECIMAL = "decimal(38,0)"


def decimal_sum(*terms: ColumnOrName) -> Column:
    """Return the sum of ``terms`` as ``decimal(38,0)`` to avoid overflow in later arithmetic."""
    return reduce(add, (as_column(term).cast(_WIDE_DECIMAL) for term in terms))


def total(*terms: ColumnOrName) -> Column:
    """Return the sum of ``terms`` as a bigint."""
    return reduce(try_add, map(as_column, terms))


def quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` truncated toward zero, as a bigint."""
    return _divide(as_column(dividend), as_column(divisor), "bigint")


def ratio(dividend: ColumnOrName, divisor: ColumnOrName, scale: int = 2) -> Column:
    """Return ``dividend / divisor`` truncated toward zero to ``scale`` decimal places."""
    unscaled_value = _divide(
        decimal_sum(dividend) * 10**scale, as_column(divisor), "decimal(31,0)"
    )
    return (unscaled_value * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(31,{scale})"
    )


def integer_percent(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``100 * dividend / divisor`` truncated toward zero, as a bigint."""
    return quotient(decimal_sum(dividend) * 100, divisor)


def percent(dividend: ColumnOrName, divisor: ColumnOrName, scale: int = 2) -> Column:
    """Return ``100 * dividend / divisor`` truncated toward zero to ``scale`` decimal places."""
    return ratio(decimal_sum(dividend) * 100, divisor, scale)


def _divide(dividend: Column, divisor: Column, result_type: str) -> Column:
    """Use bigint division if both operands fit, falling back to much slower decimal division."""
    bigint_result = call_function(
        "div", dividend.try_cast("bigint"), divisor.try_cast("bigint")
    )
    decimal_result = (decimal_sum(dividend) - decimal_sum(dividend) % divisor) / divisor
    return when(
        divisor != 0,
        coalesce(bigint_result.cast(result_type), decimal_result.try_cast(result_type)),
    )
