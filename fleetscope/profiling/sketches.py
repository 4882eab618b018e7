"""Approximate statistics from mergeable sketches, using one scan and shuffling only sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from fleetscope.functions.columns import or_zero


def estimate_distinct_counts(
    df: DataFrame, by: str, column_groups: Sequence[Sequence[str]], precision: int = 14
) -> DataFrame:
    """Estimate the distinct count of each column group, per ``by`` and overall.

    The overall rows have a null ``by`` and are computed by merging the per-key sketches. A row is
    excluded from a column group if any of the group's columns is null. The HyperLogLog sketches
    have ``2 ** precision`` registers; 14 gives a standard error of 0.8 percent and near-exact
    results at low cardinalities.
    """
    indices = range(len(column_groups))
    agg_exprs = []
    for i, columns in zip(indices, column_groups):
        all_non_null = reduce(and_, (col(name).isNotNull() for name in columns))
        sketch = hll_sketch_agg(when(all_non_null, xxhash64(*columns)), precision)
        agg_exprs += [
            count_if(all_non_null).alias(f"rows_{i}"),
            sketch.alias(f"hll_{i}"),
        ]
    grouped_df = df.groupBy(by).agg(*agg_exprs)
    overall_df = grouped_df.agg(
        *(or_zero(F.sum(f"rows_{i}")).alias(f"rows_{i}") for i in indices),
        *(hll_union_agg(f"hll_{i}", True).alias(f"hll_{i}") for i in indices),
    )
    estimates = [
        struct(
            lit(",".join(columns)).alias("subject"),
            col(f"rows_{i}").alias("filled_rows"),
            hll_sketch_estimate(f"hll_{i}").alias("distinct_estimate"),
        )
        for i, columns in zip(indices, column_groups)
    ]
    combined_df = grouped_df.unionByName(overall_df, allowMissingColumns=True)
    return combined_df.select(by, inline(array(*estimates)))


def estimate_quantiles(
    df: DataFrame, by: str, columns: Sequence[str], n: int = 20, accuracy: int = 2000
) -> DataFrame:
    """Estimate ``n`` quantile boundaries of each integer column per ``by``.

    KLL sketches retain the original values, so every boundary occurs in the column, even for very
    large integers. An ``accuracy`` of 2000 gives a rank error of at most about 0.15 percent. The
    last boundary is the exact maximum.
    """

    def summarize_column(name: str) -> Column:
        value = col(name).cast("bigint")
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            F.max(value).alias("maximum"),
            kll_sketch_agg_bigint(value, accuracy).alias("sketch"),
        )

    ranks = lit([seqno / n for seqno in range(1, n)]).cast("array<double>")
    boundaries = array_append(
        kll_sketch_get_quantile_bigint("sketch", ranks), col("maximum")
    )
    return (
        df.groupBy(by)
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select(by, inline("summaries"))
        .filter(col("value_count") > 0)
        .select(
            by,
            "column_name",
            "value_count",
            posexplode(boundaries).alias("i", "boundary"),
        )
        .select(
            by, "column_name", (col("i") + 1).alias("seqno"), "value_count", "boundary"
        )
    )
