"""Delimited text I/O: typed records with quoting, and unquoted exports for comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    unhex,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetscope.functions.columns import ColumnOrName, identifier
from fleetscope.functions.text import or_empty
from fleetscope.functions.times import format_dotted_timestamp, parse_dotted_timestamp
from fleetscope.operators.rows import sort_without_skew
from fleetscope.sources.quoted import file_lines, quoted_records


@dataclass(frozen=True)
class Dialect:
    """Format for serializing and parsing delimited records.

    Nulls are written as empty fields and integers are unquoted. All other values are quoted, with
    embedded quotes doubled. Timestamps use ``yyyy-MM-dd-HH.mm.ss.SSSSSS`` and binary values are
    hex-encoded. When parsing, quotes are optional for fields that need no escaping.
    """

    separator: str = ","
    quote: str = '"'

    def record_text(self, schema: StructType) -> Column:
        """Serialize the flat columns of ``schema`` as a delimited record."""
        return delimited_line(list(map(self._field_text, schema)), self.separator)

    def split(self, text: Column) -> Column:
        """Split a record into unquoted fields, or return null if its quoting is malformed."""
        separator, quote = (
            rf"\x{{{ord(char):x}}}" for char in (self.separator, self.quote)
        )
        field_pattern = f"(?:{quote}[^{quote}]*+{quote})++|[^{separator}{quote}]*+"
        prefixed_text = concat(lit(self.separator), text)
        tokens = regexp_extract_all(
            prefixed_text, lit(f"{separator}({field_pattern})"), 1
        )
        is_well_formed = prefixed_text.rlike(
            rf"\A(?:{separator}(?>{field_pattern}))++\z"
        )
        return when(
            is_well_formed, transform(tokens, lambda token: self._unquoted(token))
        )

    def _field_text(self, field: StructField) -> Column:
        value = col(identifier(field.name))
        quote = lit(self.quote)
        match field.dataType:
            case IntegralType():
                return value.cast("string")
            case TimestampNTZType():
                text = format_dotted_timestamp(value)
            case BinaryType():
                text = F.hex(value)
            case AtomicType():
                text = replace(value.cast("string"), quote, lit(2 * self.quote))
            case _:
                raise TypeError(
                    f"{field.name} is nested; only flat tables can be delimited"
                )
        return concat(quote, text, quote)

    def _unquoted(self, token: Column) -> Column:
        content = substring(token, 2, length(token) - 2)
        unescaped = replace(content, lit(2 * self.quote), lit(self.quote))
        return when(token.startswith(self.quote), unescaped).when(token != "", token)


CSV_DIALECT = Dialect()


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = CSV_DIALECT
) -> DataFrame:
    """Return ``path``, ``file_offset`` and the typed ``row`` of each record in the files.

    If a record does not match ``schema``, ``row`` is null and ``record_text`` holds the raw text.
    Quoted fields may span lines, and a single large file is still read in parallel.
    """
    records_df = quoted_records(file_lines(spark, path), dialect.quote)
    # Explode a one-element array so the optimizer does not recompute the value for every column.
    split_df = records_df.withColumn(
        "texts", explode(array(dialect.split(col("record_text"))))
    )
    values = (
        _parse_field(get("texts", i), f.dataType).alias(f.name)
        for i, f in enumerate(schema)
    )
    parsed_df = split_df.withColumn("row", explode(array(struct(*values))))
    row = col("row")
    indexed_names = enumerate(schema.names)
    parse_failures = array(
        *(get("texts", i).isNotNull() & row[name].isNull() for i, name in indexed_names)
    )
    is_valid = (size("texts") == len(schema)) & ~array_contains(parse_failures, True)
    return parsed_df.select(
        "path",
        "file_offset",
        when(is_valid, None).otherwise(col("record_text")).alias("record_text"),
        when(is_valid, row).alias("row"),
    )


def delimited_line(fields: Sequence[ColumnOrName], separator: str) -> Column:
    """Concatenate ``fields`` without quoting or trimming, writing nulls as empty fields."""
    return concat_ws(separator, *map(or_empty, fields))


def write_lines(
    df: DataFrame,
    path: str,
    group_col: str,
    line: Column,
    order_by: Sequence[ColumnOrName],
    partition_cols: Sequence[str] = (),
) -> None:
    """Write ``grouped_lines`` as text files to ``path``, which must not already exist.

    The output is partitioned by ``partition_cols``, whose values must not need path escaping.
    """
    grouped_lines(df, group_col, line, order_by, partition_cols).write.partitionBy(
        *partition_cols
    ).text(path)


def grouped_lines(
    df: DataFrame,
    group_col: str,
    line: Column,
    order_by: Sequence[ColumnOrName],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``line`` and ``partition_cols``, sorted by partition, group and then ``order_by``.

    Each line is prefixed with its URL-encoded group and a tab. Writing one file per group would
    create many small files for a large fleet and limit a large group to one write task. A line
    containing a line feed raises an error.
    """
    newline_error = raise_error(
        concat(lit("cannot export a line feed in a line of "), group_col)
    )
    validated_line = when(line.contains("\n"), newline_error).otherwise(line)
    text = concat_ws("\t", url_encode(group_col), validated_line).alias("line")
    return sort_without_skew(df, [*partition_cols, group_col, *order_by]).select(
        text, *partition_cols
    )


def read_lines(
    spark: SparkSession, path: str, group_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the output of ``write_lines`` as ``group_col``, ``partition_cols`` and ``line``."""
    parts = F.split("value", "\t", 2)
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        url_decode(parts[0]).alias(group_col),
        *(
            regexp_extract("_metadata.file_path", f".*/{c}=([^/]*)/", 1).alias(c)
            for c in partition_cols
        ),
        parts[1].alias("line"),
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampNTZType():
            return coalesce(parse_dotted_timestamp(text), text.try_cast(data_type))
        case BinaryType():
            return when(octet_length(text) % 2 == 0, unhex(text))
        case _:
            return text.try_cast(data_type)
