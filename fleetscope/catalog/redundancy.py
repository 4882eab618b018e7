"""Detect redundant indexes, which add storage and write overhead without serving new queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    desc,
    explode,
    first,
    forall,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetscope.catalog.objects import ORDER_SIGNS
from fleetscope.functions.columns import translate_code
from fleetscope.sources.schemas import CATALOG_TABLE_KEY

ALLOWS_DUPLICATES = "D"


def redundant_indexes(tables: DataFrame) -> DataFrame:
    """List the indexes whose columns and sort directions are a prefix of another index.

    Only non-unique indexes are reported, since unique ones enforce a constraint. The covering
    index is the widest match, with ties broken by uniqueness (unique first), then name. It is
    never reported as redundant itself, so all reported indexes can be dropped together. Indexes
    with no name, or with a missing or incomplete column definition, are ignored.
    """
    indexes = _get_index_definitions(tables)
    num_columns = size("columns")
    prefixes = transform("columns", lambda _, i: F.slice("columns", 1, i + 1))
    candidates = indexes.select(
        *CATALOG_TABLE_KEY,
        "name",
        "is_optional",
        num_columns.alias("width"),
        explode(prefixes).alias("columns"),
    )
    # Each index is a candidate for its own columns, so a window finds its best match with no join.
    # Spark would broadcast one side of that join because it underestimates exploded array sizes.
    window = Window.partitionBy(*CATALOG_TABLE_KEY, "columns")
    window = window.orderBy(desc("width"), "is_optional", "name")
    covering_exprs = {"covering": first("name"), "covering_columns": first("width")}
    ranked = candidates.withColumns(
        {name: expr.over(window) for name, expr in covering_exprs.items()}
    )
    non_unique = ranked.filter(
        col("is_optional") & (col("width") == num_columns)
    ).distinct()
    return non_unique.filter(col("name") != col("covering")).select(
        *CATALOG_TABLE_KEY,
        "name.*",
        array_join("columns", "").alias("colnames"),
        col("covering.indschema").alias("covering_indschema"),
        col("covering.indname").alias("covering_indname"),
        "covering_columns",
    )


def _get_index_definitions(tables: DataFrame) -> DataFrame:
    def format_key_column(column: Column, position: Column) -> Column:
        text = concat(translate_code(column.colorder, ORDER_SIGNS), column.colname)
        return when(column.colseq == position + 1, text)

    sortable_columns = transform(
        "keycols", lambda c: struct(c.colseq, c.alias("column"))
    )
    indexes = tables.select(*CATALOG_TABLE_KEY, inline("indexes"))
    definitions = indexes.dropna(subset=["indschema", "indname"]).select(
        *CATALOG_TABLE_KEY,
        struct("indschema", "indname").alias("name"),
        col("uniquerule").eqNullSafe(ALLOWS_DUPLICATES).alias("is_optional"),
        transform(sort_array(sortable_columns)["column"], format_key_column).alias(
            "columns"
        ),
    )
    return definitions.filter(
        (size("columns") > 0) & forall("columns", lambda c: c.isNotNull())
    )
