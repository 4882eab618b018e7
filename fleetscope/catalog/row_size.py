"""Compute declared row sizes, which determine the page size each table requires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    posexplode,
    shiftright,
    size,
    transform,
    try_add,
    try_multiply,
    when,
)

from fleetscope.functions.columns import case_when, grade, is_true, or_zero
from fleetscope.sources.schemas import CATALOG_TABLE_KEY

FIXED_WIDTH_TYPES = (
    "SMALLINT INTEGER BIGINT REAL DOUBLE DECFLOAT CHARACTER DATE TIME TIMESTAMP DECIMAL GRAPHIC"
).split()
LONG_TYPES = ["LONG VARCHAR", "LONG VARGRAPHIC"]
LARGE_OBJECT_TYPES = ["CLOB", "BLOB", "DBCLOB"]

# In-row LOB descriptor size in bytes, keyed by maximum LOB length.
DESCRIPTOR_BYTES = {
    1_024: 68,
    8_192: 92,
    65_536: 116,
    524_000: 140,
    4_190_000: 164,
    134_000_000: 196,
    536_000_000: 220,
    1_070_000_000: 252,
    1_470_000_000: 276,
    2_147_483_647: 312,
}
XML_DESCRIPTOR_BYTES = 80
LONG_DESCRIPTOR_BYTES = 20


def row_sizes(tables: DataFrame) -> DataFrame:
    """Return each table's declared row size in bytes and its count of unknown-width columns.

    Any such column makes ``row_size`` null; ``unsized_columns`` lists them.
    """
    columns = coalesce("cols", array())
    with_widths = tables.withColumn("widths", transform(columns, column_width))
    column_bytes = aggregate(
        "widths", lit(0).cast("bigint"), lambda acc, x: try_add(acc, x)
    )
    null_flag_bytes = size(F.filter(columns, lambda column: column.nullable == "Y"))
    row_overhead = when(_has_value_compression(), 2).otherwise(null_flag_bytes)
    unsized_count = size(F.filter("widths", lambda width: width.isNull()))
    return with_widths.select(
        *CATALOG_TABLE_KEY,
        try_add(column_bytes, row_overhead).alias("row_size"),
        unsized_count.cast("bigint").alias("bad_columns"),
    )


def unsized_columns(tables: DataFrame) -> DataFrame:
    """List the columns whose width cannot be computed, with the reason."""
    column = col("column")
    is_known_type = _overhead_bytes(column).isNotNull()
    return (
        tables.select(
            *CATALOG_TABLE_KEY,
            "compression",
            posexplode("cols").alias("index", "column"),
        )
        .filter(column_width(column).isNull())
        .select(
            *CATALOG_TABLE_KEY,
            (col("index") + 1).alias("column_no"),
            "column.colname",
            _type_name(column).alias("typename"),
            _length(column).alias("length"),
            when(is_known_type, "impossible length")
            .otherwise("unknown type")
            .alias("problem"),
        )
    )


def column_width(column: Column) -> Column:
    """Return the in-row size in bytes of a ``cols`` entry, or null if it is unknown."""
    return try_add(_content_bytes(column), _overhead_bytes(column))


def _content_bytes(column: Column) -> Column:
    type_name = _type_name(column)
    length = _length(column)
    return case_when(
        [
            (type_name == "DECIMAL", shiftright(length, 1) + 1),
            (type_name.isin("GRAPHIC", "VARGRAPHIC"), try_multiply(length, lit(2))),
            (type_name.isin(*FIXED_WIDTH_TYPES, "VARCHAR"), length),
            (type_name.isin(LONG_TYPES), LONG_DESCRIPTOR_BYTES),
            # All other types store either inline data or a descriptor in the row.
            (or_zero(column.inline_length) != 0, column.inline_length),
            (_is_structured(column), column.udt.inline_length),
            (type_name == "XML", XML_DESCRIPTOR_BYTES),
        ],
        otherwise=grade(length, DESCRIPTOR_BYTES),
    )


def _overhead_bytes(column: Column) -> Column:
    """Return a column's offset and length overhead in bytes, or null for an unknown type.

    Value compression adds an offset to fixed-width types and omits the length field for others.
    """
    type_name = _type_name(column)
    is_compressed = _has_value_compression()
    is_variable_width = type_name.isin(
        "VARCHAR", "VARGRAPHIC", *LONG_TYPES, *LARGE_OBJECT_TYPES
    )
    return case_when(
        [
            (type_name.isin(FIXED_WIDTH_TYPES), when(is_compressed, 2).otherwise(0)),
            (type_name == "XML", when(is_compressed, 1).otherwise(3)),
            (
                is_variable_width | _is_structured(column),
                when(is_compressed, 2).otherwise(4),
            ),
        ]
    )


def _type_name(column: Column) -> Column:
    return coalesce(column.udt.sourcename, column.typename)


def _length(column: Column) -> Column:
    return coalesce(column.udt.length, column.length)


def _is_structured(column: Column) -> Column:
    return column.udt.metatype == "R"


def _has_value_compression() -> Column:
    return is_true(col("compression").isin("B", "V"))
