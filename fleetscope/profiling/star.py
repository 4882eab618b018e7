"""Statistics of dimension columns over a star-schema join.

A brand may be one of 25 in its dimension table and still account for half of all sales. That
skew is only visible when profiling the joined data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from fleetscope.operators.rows import union_by_name
from fleetscope.profiling import exact
from fleetscope.session import checkpoint


class Dimension(NamedTuple):
    """A dimension table, its primary key, and the matching foreign key in the fact table."""

    rows: DataFrame
    key: str
    foreign_key: str


def star_statistics(
    fact_df: DataFrame,
    dimensions: Sequence[Dimension],
    columns: Sequence[str],
    groups: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Profile ``columns`` and column ``groups`` over the inner join of facts and dimensions.

    Returns one row per ``subject``, ``statistic`` and ``seqno``, with the count in ``amount``.
    The join is computed once and immediately aggregated to row counts by the profiled columns.
    """
    joined_df = fact_df
    for dim_df, key, foreign_key in dimensions:
        joined_df = joined_df.join(dim_df, fact_df[foreign_key] == dim_df[key])
    profiled_cols = dict.fromkeys(
        [*columns, *(name for group in groups for name in group)]
    )
    aggregated_df = checkpoint(
        joined_df.groupBy(*profiled_cols).agg(count("*").alias("_facts"))
    )
    counts_df = exact.value_counts(aggregated_df, columns, weight="_facts")

    totals_df = exact.cardinalities(counts_df, columns).unpivot(
        "column_name", ["card", "numnulls", "colcard"], "statistic", "amount"
    )
    if groups:
        totals_df = totals_df.union(
            exact.group_statistics(aggregated_df, groups).select(
                "column_group", lit("colcard"), "group_card"
            )
        )
    null_string = lit(None).cast("string")
    stats_dfs = [
        totals_df.select("column_name", "statistic", lit(0), null_string, "amount"),
        exact.frequent_values(counts_df).select(
            "column_name", lit("frequent"), "seqno", "col_value", "value_count"
        ),
        exact.quantiles(counts_df).select(
            "column_name", lit("quantile"), "seqno", "col_value", "rows_at_or_below"
        ),
    ]
    return union_by_name(
        df.toDF("subject", "statistic", "seqno", "col_value", "amount")
        for df in stats_dfs
    )
