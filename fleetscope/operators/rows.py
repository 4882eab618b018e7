"""Row operators: deduplicate, explode arrays, sort and union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from fleetscope.functions.columns import ColumnOrName


def deduplicate(
    df: DataFrame, key_cols: Sequence[ColumnOrName], *columns: ColumnOrName
) -> DataFrame:
    """Select ``key_cols`` and ``columns`` and drop duplicate rows.

    Rows with the same key must be exact duplicates. Projecting first means only the output
    columns are shuffled, and duplicates are combined map-side before the shuffle.
    """
    return df.select(*key_cols, *columns).distinct()


def entries(df: DataFrame, key_cols: Sequence[str], array_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per entry, with ``key_cols`` and the entry's fields.

    Input rows are deduplicated; duplicate entries within an array are preserved.
    """
    return deduplicate(df.filter(size(array_col) > 0), key_cols, array_col).select(
        *key_cols, inline(array_col)
    )


def explode_first_entries(
    df: DataFrame,
    key_cols: Sequence[str],
    array_col: ColumnOrName,
    name_col: str,
    **metrics: ColumnOrName,
) -> DataFrame:
    """Return ``key_cols``, ``name_col`` and ``metrics`` for the first array entry of each name.

    Entries with a null name are dropped, and duplicate input rows count once.
    """
    return (
        df.select(*key_cols, posexplode(array_col).alias("_position", "_item"))
        .select(*key_cols, "_position", "_item.*")
        .filter(col(name_col).isNotNull())
        .groupBy(*key_cols, name_col)
        .agg(
            *(
                min_by(value, "_position").alias(alias)
                for alias, value in metrics.items()
            )
        )
    )


def sort_without_skew(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df``, breaking ties by input partition id so equal sort keys do not cause skew."""
    return (
        df.withColumn("_part", spark_partition_id())
        .orderBy(*order_by, "_part")
        .drop("_part")
    )


def conform_columns(df: DataFrame, schema: StructType) -> list[Column]:
    """Return expressions that cast ``df`` to ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    return [
        (col(f.name) if f.name in existing_cols else lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in schema
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
