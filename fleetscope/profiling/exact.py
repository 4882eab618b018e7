"""Exact column statistics.

A single scan aggregates a table into ``value_counts``, from which the statistics are derived.
Partial aggregation handles skew: a very frequent value is shuffled as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
)

from fleetscope.functions.arithmetic import quotient, decimal_sum
from fleetscope.functions.columns import identifier
from fleetscope.operators.ranking import add_preceding_sum, top_k

_COLUMN_KEY = ["column_name"]


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count occurrences of each value in ``columns``, including nulls, grouped by ``by``.

    ``weight`` optionally names a column holding the number of rows each input row represents.

    The result has ``column_name``, ``value``, ``col_value`` (the value cast to string) and
    ``value_count``. ``value`` is a struct with one field per data type, so that columns of
    different types share a shuffle and keep their native sort order.
    """
    types = {name: df.schema[name].dataType for name in columns}
    slots = {
        data_type: f"slot_{i}"
        for i, data_type in enumerate(dict.fromkeys(types.values()))
    }

    def build_value_struct(name: str) -> Column:
        values = {slot: lit(None).cast(data_type) for data_type, slot in slots.items()}
        values[slots[types[name]]] = col(identifier(name))
        slot_cols = [value.alias(slot) for slot, value in values.items()]
        return struct(lit(name).alias("column_name"), *slot_cols)

    counts_df = (
        df.withColumn("_weight", col(weight) if weight else lit(1))
        .select(*by, "_weight", inline(array(*map(build_value_struct, columns))))
        .groupBy(*by, "column_name", *slots.values())
        .agg(F.sum("_weight").alias("value_count"))
    )
    return counts_df.select(
        *by,
        "column_name",
        struct(*slots.values()).alias("value"),
        coalesce(*(col(slot).cast("string") for slot in slots.values())).alias(
            "col_value"
        ),
        "value_count",
    )


def cardinalities(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, distinct count, null count and mean byte length of each column."""
    is_null = col("col_value").isNull()
    count = col("value_count")
    stats_df = counts_df.groupBy("column_name").agg(
        F.sum(count).alias("card"),
        F.count("col_value").alias("colcard"),
        F.sum(when(is_null, count)).alias("numnulls"),
        (F.sum(octet_length("col_value") * count) / F.sum(when(~is_null, count))).alias(
            "avgcollen"
        ),
    )
    # An empty table has no value counts, but every column must still be reported.
    names_df = counts_df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(
        0, ["card", "colcard", "numnulls"]
    )


def basic_statistics(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``cardinalities`` plus the two lowest and two highest values of each column.

    Optimizers use the second-lowest and second-highest values as range bounds, because the
    minimum and maximum are often sentinel values.
    """

    def get_top_two(order: Column) -> DataFrame:
        # value_count is not a tiebreaker. Using it stops Spark planning a second scan without it.
        return top_k(
            counts_df, _COLUMN_KEY, [col("col_value").isNull(), order, "value_count"], 2
        )

    highest_df = get_top_two(desc("value")).withColumn("place", -col("place"))
    ranked_df = get_top_two(asc("value")).union(highest_df)
    rank_by_stat = {"low_value": 1, "low2key": 2, "high2key": -2, "high_value": -1}
    extremes_df = ranked_df.groupBy("column_name").agg(
        *(
            F.max(when(col("place") == rank, col("col_value"))).alias(name)
            for name, rank in rank_by_stat.items()
        )
    )
    return (
        cardinalities(counts_df, columns)
        .join(extremes_df, "column_name", "left")
        .select(
            "column_name", "card", "colcard", "numnulls", *rank_by_stat, "avgcollen"
        )
    )


def frequent_values(counts_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each column's ``n`` most frequent non-null values, breaking ties by lowest value."""
    top_df = top_k(
        _drop_null_values(counts_df),
        _COLUMN_KEY,
        [desc("value_count"), "value"],
        n,
        "seqno",
    )
    return top_df.select("column_name", "seqno", "col_value", "value_count")


def quantiles(counts_df: DataFrame, n: int = 20) -> DataFrame:
    """Return ``n`` exact quantile boundaries per column, each with its cumulative row count.

    Boundary ``seqno`` is the lowest value with at least ``seqno / n`` of the non-null rows at or
    below it, so a frequent value can appear as several boundaries.
    """
    cumulative_df = add_preceding_sum(
        _drop_null_values(counts_df), _COLUMN_KEY, ["value"], "value_count", "below"
    )
    totals_df = cumulative_df.groupBy("column_name").agg(
        F.sum("value_count").alias("size")
    )
    # Safe to broadcast: one row per profiled column, regardless of table size.
    with_totals_df = cumulative_df.join(broadcast(totals_df), _COLUMN_KEY).withColumn(
        "rows_at_or_below", col("below") + col("value_count")
    )
    first_seqno = quotient(col("below") * n, "size") + 1
    last_seqno = quotient(col("rows_at_or_below") * n, "size")
    return with_totals_df.filter(first_seqno <= last_seqno).select(
        "column_name",
        explode(sequence(first_seqno.cast("int"), last_seqno.cast("int"))).alias(
            "seqno"
        ),
        "col_value",
        "rows_at_or_below",
    )


def group_statistics(df: DataFrame, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Count distinct value combinations in each column group, treating null as a value.

    ``independent_card`` is an optimizer's estimate assuming independent columns: the product of
    their distinct counts. ``correlation_factor`` is the ratio of that estimate to the true count.
    """
    columns = list(dict.fromkeys(name for group in groups for name in group))
    grouping_sets = {frozenset(group) for group in groups} | {
        frozenset([name]) for name in columns
    }

    def get_grouping_id(subset: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in subset
        )

    def count_distinct(subset: Sequence[str]) -> Column:
        return count_if(col("subset") == get_grouping_id(subset))

    distinct_df = df.groupingSets(sorted(map(sorted, grouping_sets)), *columns).agg(
        grouping_id().alias("subset")
    )
    stats_structs = [
        struct(
            lit(",".join(group)).alias("column_group"),
            count_distinct(group).alias("group_card"),
            reduce(mul, (decimal_sum(count_distinct([name])) for name in group)).alias(
                "independent_card"
            ),
        )
        for group in groups
    ]
    correlation_factor = try_divide(
        col("independent_card").cast("double"), "group_card"
    )
    return (
        distinct_df.agg(array(*stats_structs).alias("groups"))
        .select(inline("groups"))
        .withColumn("correlation_factor", correlation_factor)
    )


def _drop_null_values(counts_df: DataFrame) -> DataFrame:
    return counts_df.filter(col("col_value").isNotNull())
