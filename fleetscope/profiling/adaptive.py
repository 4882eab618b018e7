"""Statistics that are exact for small tables and estimated from a sample for large ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, when

from fleetscope.functions.columns import or_zero, translate_code
from fleetscope.operators.ranking import first_per_group
from fleetscope.operators.sampling import uniform_hash
from fleetscope.profiling.exact import value_counts

MIN_ROWS_FOR_SAMPLING = 1_000_000
SAMPLE_RATE = 0.1


def adaptive_statistics(
    df: DataFrame,
    table_col: str,
    recorded_row_counts: Mapping[Any, int],
    columns: Sequence[str],
    key_cols: Sequence[str],
    sample_from: int = MIN_ROWS_FOR_SAMPLING,
    sample_rate: float = SAMPLE_RATE,
) -> DataFrame:
    """Profile ``columns``, cast to strings, for each table identified by ``table_col``.

    Tables with a recorded row count of at least ``sample_from`` are sampled at ``sample_rate`` by
    hashing the unique key ``key_cols``, and their counts are scaled up. Their distinct counts use
    the first-order jackknife estimator of Haas et al. (VLDB 1995): each value seen only once
    implies nearly one additional value missing from the sample.
    """
    large_tables = {
        name: True
        for name, count in recorded_row_counts.items()
        if count >= sample_from
    }
    is_sampled = translate_code(table_col, large_tables).isNotNull()
    effective_rate = when(is_sampled, sample_rate).otherwise(1.0)
    sample = df.filter(~is_sampled | (uniform_hash(key_cols) < sample_rate)).select(
        table_col, *(col(name).cast("string") for name in columns)
    )
    counts = value_counts(sample, columns, by=[table_col])

    def scale_count(count):
        return F.round(or_zero(count) / effective_rate).cast("bigint")

    group_cols = [table_col, "column_name"]
    is_null = col("col_value").isNull()
    count = col("value_count")
    totals = counts.groupBy(*group_cols).agg(
        F.sum(count).alias("rows"),
        F.sum(when(is_null, count)).alias("nulls"),
        F.count("col_value").alias("seen"),
        count_if(~is_null & (count == 1)).alias("seen_once"),
    )
    top_values = first_per_group(
        counts, group_cols, [is_null, count.desc(), "col_value"]
    )
    estimated_unseen = floor(col("seen_once") * (1 - effective_rate))
    return totals.join(top_values, group_cols).select(
        *group_cols,
        is_sampled.alias("sampled"),
        scale_count("rows").alias("card"),
        scale_count("nulls").alias("numnulls"),
        (col("seen") + estimated_unseen).alias("colcard"),
        col("col_value").alias("top_value"),
        scale_count(when(~is_null, count)).alias("top_count"),
    )
