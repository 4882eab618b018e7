"""Reports on catalog tables, columns and indexes. None of them requires a shuffle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from fleetscope.functions.arithmetic import percent, quotient, ratio, decimal_sum
from fleetscope.functions.columns import translate_code
from fleetscope.functions.text import truncate_column, join_non_null
from fleetscope.sources.schemas import CATALOG_TABLE_KEY

# Prefixes for ascending, descending and INCLUDE (non-key) index columns.
ORDER_SIGNS = {"A": "+", "D": "-", "I": "|"}


def index_shapes(tables: DataFrame) -> DataFrame:
    """Report each index's key size as a percentage of the row size, and its clustering.

    An index nearly as wide as the row saves little over a table scan, and a range scan on a
    poorly clustered index causes random page reads.
    """
    has_row_stats = (col("tabtype") == "T") & (col("avgrowsize") > 0)
    # Cast via string so that 0.29 becomes 29 percent rather than the floating-point 28.99...
    factor = col("clusterfactor").cast("string").try_cast("decimal(38,22)")
    cluster_pct = (factor - factor % lit(Decimal("0.0001"))) * 100
    return tables.select(
        *CATALOG_TABLE_KEY, "tabtype", "avgrowsize", inline("indexes")
    ).select(
        *CATALOG_TABLE_KEY,
        "indschema",
        truncate_column("indname", 20),
        "avgrowsize",
        "avgleafkeysize",
        when(has_row_stats, percent("avgleafkeysize", "avgrowsize", 3)).alias(
            "pct_of_row_size"
        ),
        cluster_pct.cast("decimal(31,2)").alias("cluster_pct"),
    )


def index_signatures(tables: DataFrame, max_length: int = 100) -> DataFrame:
    """Build each index's signature from its ordered key columns, e.g. ``+ID-DUE_ON|AMOUNT``."""

    def to_sortable_entry(column: Column) -> Column:
        text = concat(translate_code(column.colorder, ORDER_SIGNS), column.colname)
        return struct(column.colseq.isNull(), column.colseq, text.alias("text"))

    signature = join_non_null(
        sort_array(transform("keycols", to_sortable_entry))["text"]
    )
    return tables.select(*CATALOG_TABLE_KEY, inline("indexes")).select(
        *CATALOG_TABLE_KEY,
        truncate_column("indschema", 12),
        truncate_column("indname", 25),
        "uniquerule",
        substring(signature, 1, max_length).alias("colnames"),
    )


def table_sizes(tables: DataFrame) -> DataFrame:
    """Report each table's physical size and reclaimable space per node, and its compression."""
    size_kb = decimal_sum(
        "data_object_p_size", "col_object_p_size", "index_object_p_size"
    )
    return tables.select(
        *CATALOG_TABLE_KEY, "pctpagessaved", inline_outer("sizes")
    ).select(
        *CATALOG_TABLE_KEY,
        "dbpartitionnum",
        quotient(size_kb, lit(1024)).alias("physical_size_mb"),
        "reclaimable_space",
        "pctpagessaved",
        ratio(lit(100), 100 - decimal_sum("pctpagessaved")).alias("compression_ratio"),
    )


def column_encoding(tables: DataFrame) -> DataFrame:
    """List the percentage of dictionary-encoded values in each column.

    A low percentage means the dictionary was built from rows unrepresentative of later data.
    """
    columns = tables.select(
        *CATALOG_TABLE_KEY, posexplode("cols").alias("index", "column")
    )
    return columns.select(*CATALOG_TABLE_KEY, "index", "column.*").select(
        *CATALOG_TABLE_KEY,
        (col("index") + 1).alias("column_no"),
        truncate_column("colname", 20),
        "pctencoded",
        "colcard",
    )


def search(tables: DataFrame, pattern: str) -> DataFrame:
    """Find the tables, columns and indexes whose entire name matches the LIKE ``pattern``."""
    names_by_kind = {
        "table": array("tabname"),
        "column": col("cols.colname"),
        "index": col("indexes.indname"),
    }
    kind_structs = [
        struct(lit(kind).alias("entry_kind"), names.alias("names"))
        for kind, names in names_by_kind.items()
    ]
    return (
        tables.select(*CATALOG_TABLE_KEY, array(*kind_structs).alias("kinds"))
        .select(*CATALOG_TABLE_KEY, inline("kinds"))
        .select(*CATALOG_TABLE_KEY, "entry_kind", explode("names").alias("entry_name"))
        .filter(col("entry_name").like(pattern))
    )
