"""Export flat tables to delimited files and load delimited files into tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    unix_micros,
)
from pyspark.sql.types import BinaryType, StructType, TimestampType

from fleetscope.functions.columns import identifier
from fleetscope.loading.loads import Mode, writer
from fleetscope.profiling.exact import basic_statistics, value_counts
from fleetscope.session import checkpoint, run_concurrently
from fleetscope.sources.delimited import CSV_DIALECT, Dialect, read_delimited
from fleetscope.sources.schemas import bigints, fields, build_schema, strings
from fleetscope.sources.store import TableLayout, Store

_EXCEPTIONS_LAYOUT = TableLayout(
    build_schema(strings("path"), bigints("file_offset"), strings("record_text"))
)
_LOAD_LOG_LAYOUT = TableLayout(
    build_schema(
        strings("table_name source mode"),
        bigints("records_read records_loaded records_rejected"),
        fields(TimestampType(), "logged_at"),
    )
)
_EXPORT_LOG_SCHEMA = (
    "exported_at_us bigint, subfolder string, columns string, rows bigint"
)


@dataclass(frozen=True)
class ExportMetadata:
    """The file location, schema and row count of an exported table."""

    files: str
    schema: StructType
    rows: int

    @classmethod
    def current(cls, spark: SparkSession, export_dir: str, name: str) -> ExportMetadata:
        """Return metadata for the latest complete export of table ``name`` in ``export_dir``."""
        log_df = spark.read.json(f"{export_dir}/{name}/log", schema=_EXPORT_LOG_SCHEMA)
        latest = log_df.orderBy(desc("exported_at_us")).first()
        return cls(
            f"{export_dir}/{name}/{latest.subfolder}",
            StructType.fromDDL(latest.columns),
            latest.rows,
        )


def export_table(df: DataFrame, export_dir: str, name: str) -> ExportMetadata:
    """Write ``df`` as gzipped CSV files that ``load_files`` can read back losslessly.

    The files are written to a new subfolder of ``export_dir/name``. The export is then committed
    by appending its schema and row count to ``export_dir/name/log``, superseding the previous
    one. Readers therefore never see a partial export; superseded files are left to expire.
    """
    spark = df.sparkSession
    subfolder = f"data_{uuid.uuid4().hex}"
    observation = Observation()
    records = df.select(CSV_DIALECT.record_text(df.schema)).observe(
        observation, count("*").alias("n")
    )
    records.write.text(f"{export_dir}/{name}/{subfolder}", compression="gzip")
    log_entry = spark.range(1, numPartitions=1).select(
        unix_micros(current_timestamp()).alias("exported_at_us"),
        lit(subfolder).alias("subfolder"),
        lit(df.schema.toNullable().toDDL()).alias("columns"),
        lit(observation.get["n"]).alias("rows"),
    )
    log_entry.write.json(f"{export_dir}/{name}/log", mode="append")
    return ExportMetadata.current(spark, export_dir, name)


def load_files(
    store: Store,
    name: str,
    path: str,
    schema: StructType,
    mode: Mode,
    dialect: Dialect = CSV_DIALECT,
) -> DataFrame:
    """Replace or append to table ``name`` with the delimited files at ``path``, and return it.

    Records that do not match ``schema`` go to ``NAME_exceptions`` with their file and offset. The
    counts are appended to ``load_log``, and ``NAME_statistics`` is refreshed from the full table.
    """
    target = store.table(name, TableLayout(schema.toNullable()))
    write_valid = writer(target, mode)
    write_rejected = writer(store.table(f"{name}_exceptions", _EXCEPTIONS_LAYOUT), mode)
    records = checkpoint(read_delimited(store.spark, path, schema, dialect))
    is_valid = col("row").isNotNull()
    run_concurrently(
        store.spark,
        [
            lambda: write_valid(records.filter(is_valid).select("row.*")),
            lambda: write_rejected(records.filter(~is_valid).drop("row")),
        ],
    )
    counts = count("*"), count_if(is_valid), count_if(~is_valid)
    log_entry = records.agg(*map(lit, (name, path, mode)), *counts, current_timestamp())
    store.table("load_log", _LOAD_LOG_LAYOUT).append(
        log_entry.toDF(*_LOAD_LOG_LAYOUT.schema.names)
    )

    hex_cols = {
        f.name: F.hex(identifier(f.name)) for f in schema if f.dataType == BinaryType()
    }
    frequencies = value_counts(target.read().withColumns(hex_cols), schema.names)
    store.save(f"{name}_statistics", basic_statistics(frequencies, schema.names))
    return target.read()
