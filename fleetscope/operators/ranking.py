"""Ranking and row numbering within groups, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from fleetscope.functions.columns import ColumnOrName, as_column, or_zero
from fleetscope.session import checkpoint

_BLOCK_BITS = 12


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) Spark applies the
    limit before the shuffle too, so a task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_k(df, group_by, order_by, 1, "_place").drop("_place")


def add_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from 1. See ``add_preceding_sum`` for ``block``."""
    indexed_df = add_preceding_sum(df, group_by, order_by, lit(1), output_col, block)
    return indexed_df.withColumn(output_col, col(output_col) + 1)


def add_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` over the preceding rows in each group; 0 if none.

    Each group is processed in blocks, and only the block subtotals are shuffled to a single task.
    ``block`` must be non-decreasing in ``order_by`` order. If omitted, the rows are sorted and
    split into fixed-size blocks, which works for any ordering but requires a checkpoint.
    """
    partials_df = _aggregate_preceding(
        df, group_by, order_by, as_column(value), F.sum, block
    )
    result_df = partials_df.withColumn(
        output_col, or_zero("_in_block") + or_zero("_before_block")
    )
    return result_df.drop("_in_block", "_before_block")


def add_preceding_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Like ``add_preceding_sum``, but add the minimum preceding ``value``; null if none."""
    partials_df = _aggregate_preceding(
        df, group_by, order_by, as_column(value), F.min, block
    )
    result_df = partials_df.withColumn(output_col, least("_in_block", "_before_block"))
    return result_df.drop("_in_block", "_before_block")


def _aggregate_preceding(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    aggregate: Callable[[ColumnOrName], Column],
    block: Column | None,
) -> DataFrame:
    """Add two partial aggregates of the preceding rows: ``_in_block`` and ``_before_block``."""
    if block is None:
        # Range partition bounds are sampled, so checkpoint to give both reads below the same ids.
        sorted_df = df.orderBy(*group_by, *order_by).withColumn(
            "_id", monotonically_increasing_id()
        )
        df = checkpoint(sorted_df)
        block = shiftright("_id", _BLOCK_BITS)
    # A struct key makes the join null-safe and lets it reuse the window's shuffle.
    key_struct = struct(*group_by, block.alias("_number"))
    keyed_df = df.withColumns(
        {"_block_hash": xxhash64(key_struct), "_block": key_struct}
    )
    block_key = ["_block_hash", "_block"]

    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*block_key).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    group_cols = [col("_block")[name] for name in group_by]
    group_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block._number")
        .rowsBetween(*preceding_frame)
    )
    prior_block_aggs = (
        keyed_df.groupBy(*block_key)
        .agg(aggregate(value).alias("_subtotal"))
        .select(
            *block_key, aggregate("_subtotal").over(group_window).alias("_before_block")
        )
        .filter(col("_before_block").isNotNull())
    )
    return (
        keyed_df.withColumn("_in_block", aggregate(value).over(block_window))
        .join(prior_block_aggs, block_key, "left")
        .drop(*block_key, "_id")
    )
