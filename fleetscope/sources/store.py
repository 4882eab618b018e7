"""Managed Parquet tables in Spark's catalog, with the row-level operations that the jobs need.

Parquet has no ``DELETE`` or ``MERGE``, so these are implemented by dropping and rewriting
partitions. Every change is a catalog statement or a DataFrame write; files are never accessed
directly, and tables not created by this module are rejected. Each table has one writer at a time.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from fleetscope.functions.columns import identifier, is_true
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.rows import conform_columns
from fleetscope.session import new_scratch_path

PartitionSpec = Mapping[str, str | None]

_ATTEMPT_ID_CONF = "mapreduce.job.application.attempt.id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Table properties that mark a table as created by this module, and a staging table as complete.
_OWNERSHIP_PROPERTY = "fleetscope.table"
_COMPLETE_PROPERTY = "fleetscope.complete"


@dataclass(frozen=True)
class TableLayout:
    """The schema and physical layout of a table.

    ``compact`` shuffles each write of a partitioned table into a few evenly sized files; the
    shuffle is not worth it for short-lived data. Spark splits a large partition by size; the
    SQL expressions in ``spread_by`` are extra rebalance keys that can split it sooner.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compression: str = "snappy"
    compact: bool = True
    spread_by: Sequence[str] = ()
    file_format: str = "parquet"


@dataclass(frozen=True)
class PartitionDeleteResult:
    """The number of rows deleted from one partition."""

    partition: PartitionSpec
    rows: int


class Store:
    """A catalog database that holds the tables of one or more jobs."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f"LOCATION {sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Return a new, empty store in the shared checkpoint directory."""
        location = new_scratch_path(spark, purpose)
        return cls(spark, location.rpartition("/")[2], location)

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL identifier of the table or view ``name``."""
        return f"{identifier(self.database)}.{identifier(name)}"

    def table(self, name: str, layout: TableLayout) -> Table:
        """Open a table for writing: create it if missing, else recover any interrupted write."""
        table = Table(self, name, layout)
        table.open()
        return table

    def existing_table(self, name: str) -> Table:
        """Open a table for writing with its existing schema and partitioning."""
        columns = self.spark.catalog.listColumns(self.qualified(name))
        partition_by = [column.name for column in columns if column.isPartition]
        return self.table(
            name,
            TableLayout(self.spark.table(self.qualified(name)).schema, partition_by),
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``df`` and return the stored data."""
        table = self.table(name, TableLayout(df.schema.toNullable()))
        table.overwrite(df)
        return table.read()

    def create_view(self, name: str, query: str) -> None:
        """Create a view if it does not exist."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")


class Table:
    """A table in a ``Store``. Every write except ``append`` is safe to retry after a failure."""

    def __init__(self, store: Store, name: str, layout: TableLayout):
        self.spark = store.spark
        self.name = store.qualified(name)
        self.layout = layout
        self._pending = store.qualified(f"{name}__pending")
        data_columns = [c for c in layout.schema.names if c not in layout.partition_by]
        self._stored_order = [*data_columns, *layout.partition_by]

    def open(self) -> None:
        """Create the table, or validate its schema and recover from any interrupted write."""
        if not self.exists():
            self._create()
            return
        if not self._is_marked(self.name, _OWNERSHIP_PROPERTY):
            # Overwriting a partition of such a table could replace all of its partitions.
            raise ValueError(f"{self.name} was not created by fleetscope")
        self._check_columns(self.spark.table(self.name).schema)
        if self.layout.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self._finish_rewrite()

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Return the stored rows, with the columns in their declared order."""
        return self.spark.table(self.name).select(
            *map(identifier, self.layout.schema.names)
        )

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a partition-pruning filter that matches the partitions present in ``df``."""
        return build_partition_filter(df, self.layout.partition_by)

    def partitions(self) -> list[PartitionSpec]:
        """List the table's partitions from the catalog, with their values as strings."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [_parse_partition(row[0]) for row in partition_rows]

    def holds_data(self) -> bool:
        """Return whether the table may have rows, using metadata only."""
        return bool(
            self.partitions() if self.layout.partition_by else self.read().inputFiles()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df``, filling missing columns with nulls."""
        return df.select(*conform_columns(df, self.layout.schema))

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must have exactly the table's columns and types."""
        self._finish_rewrite()
        self._insert(self._arranged(df), overwrite=False)

    def append_new(
        self, df: DataFrame, key: Sequence[str], partition_filter: Column | None = None
    ) -> None:
        """Append the rows whose ``key`` is not stored yet. The key must determine the partition.

        Only the partitions present in ``df`` are scanned. If they are already known, pass them
        as ``partition_filter`` to avoid an extra pass over ``df``.
        """
        self._finish_rewrite()
        if self.holds_data():
            existing_df = self.read().filter(
                self.partitions_of(df) if partition_filter is None else partition_filter
            )
            df = lookup_join(df, existing_df.select(*key), key, "left_anti")
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        self._finish_rewrite()
        self._insert(self._arranged(df), overwrite=True)

    def upsert(
        self, df: DataFrame, key: Sequence[str], preserve: Sequence[str] = ()
    ) -> None:
        """Upsert ``df``, which must have one row per ``key``.

        Updated rows keep their values in the ``preserve`` columns. The key must determine the
        partition.
        """
        self._finish_rewrite()
        if not self.holds_data():
            self.append(df)
            return
        self._check_columns(df.schema)
        columns = self.layout.schema.names
        existing_df = self.read().filter(self.partitions_of(df))
        versions_df = existing_df.select(
            *key, struct(*columns).alias("_old")
        ).unionByName(
            df.select(*key, struct(*columns).alias("_new")), allowMissingColumns=True
        )
        old, new = (first(version, ignorenulls=True) for version in ("_old", "_new"))
        merged_df = versions_df.groupBy(*key).agg(
            coalesce(new, old).alias("_last"), coalesce(old, new).alias("_first")
        )
        self._rewrite(
            merged_df.select(
                *(f"_first.{c}" if c in preserve else f"_last.{c}" for c in columns)
            )
        )

    def delete(
        self, condition: Column, partition_filter: Column | None = None
    ) -> list[PartitionDeleteResult]:
        """Delete the rows where ``condition`` is true; rows where it is null are kept.

        ``partition_filter`` is a predicate on partition columns that limits the scan.
        """
        self._finish_rewrite()
        return self._remove(
            self.read().withColumn("_doomed", condition), partition_filter
        )

    def delete_keys(
        self, keys_df: DataFrame, partition_filter: Column | None = None
    ) -> list[PartitionDeleteResult]:
        """Delete the rows that match ``keys_df`` on all of its columns. Keys must be distinct."""
        self._finish_rewrite()
        flagged_keys_df = keys_df.withColumn("_doomed", lit(True))
        return self._remove(
            lookup_join(self.read(), flagged_keys_df, keys_df.columns, "left"),
            partition_filter,
        )

    def drop_partitions(self, partitions: Iterable[PartitionSpec]) -> None:
        """Drop whole partitions without reading them."""
        self._finish_rewrite()
        if clauses := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def truncate(self) -> None:
        """Delete all rows and keep the table definition."""
        self._finish_rewrite()
        if self.layout.partition_by:
            self.drop_partitions(self.partitions())
        else:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def drop(self) -> None:
        """Drop the table."""
        for name in (self._pending, self.name):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _create(self) -> None:
        layout = self.layout
        partition_by = ", ".join(map(identifier, layout.partition_by))
        self.spark.sql(
            f"CREATE TABLE {self.name} ({layout.schema.toDDL()}) USING {layout.file_format} "
            f"OPTIONS (compression '{layout.compression}', partitionOverwriteMode 'dynamic') "
            f"TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true') "
            + (f"PARTITIONED BY ({partition_by})" if partition_by else "")
        )

    def _check_columns(self, schema: StructType) -> None:
        actual = {field.simpleString() for field in schema}
        expected = {field.simpleString() for field in self.layout.schema}
        if actual != expected:
            raise ValueError(
                f"columns do not fit {self.name}: missing {sorted(expected - actual)}, "
                f"unexpected {sorted(actual - expected)}"
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        self._check_columns(df.schema)
        layout = self.layout
        if layout.partition_by and layout.compact:
            rebalance_columns = {
                f"_spread_{i}": expr(sql) for i, sql in enumerate(layout.spread_by)
            }
            df = df.withColumns(rebalance_columns).hint(
                "rebalance", *layout.partition_by, *rebalance_columns
            )
        if layout.sort_by:
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        return df

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        _isolate_task_output(df.sparkSession)
        reordered_df = df.select(*map(identifier, self._stored_order))
        reordered_df.write.insertInto(self.name, overwrite=overwrite)
        # Streaming writes use a cloned session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _remove(
        self, flagged_df: DataFrame, partition_filter: Column | None
    ) -> list[PartitionDeleteResult]:
        """Delete flagged rows: drop fully flagged partitions and rewrite partly flagged ones."""
        if not self.holds_data():
            return []
        if partition_filter is not None:
            flagged_df = flagged_df.filter(partition_filter)
        should_delete = is_true(col("_doomed"))
        label = _partition_label(self.layout.partition_by)
        affected_partitions = (
            flagged_df.groupBy(*self.layout.partition_by)
            .agg(
                count_if(should_delete).alias("removed"),
                count_if(~should_delete).alias("kept"),
            )
            .select(label.alias("label"), "removed", "kept")
            .filter(col("removed") > 0)
            .collect()
        )
        if labels_to_rewrite := [row.label for row in affected_partitions if row.kept]:
            self._rewrite(
                flagged_df.filter(label.isin(labels_to_rewrite) & ~should_delete).drop(
                    "_doomed"
                )
            )
        partitions_to_drop = [
            json.loads(row.label) for row in affected_partitions if not row.kept
        ]
        if self.layout.partition_by:
            self.drop_partitions(partitions_to_drop)
        elif partitions_to_drop:
            self.truncate()
        return [
            PartitionDeleteResult(json.loads(row.label), row.removed)
            for row in affected_partitions
        ]

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` is derived from, without data loss on failure.

        The rows are written to a staging table first. The target is untouched until the staging
        table is marked complete; after that, the overwrite can be retried until it succeeds.
        """
        self.spark.sql(
            f"CREATE TABLE {self._pending} ({self.layout.schema.toDDL()}) USING parquet"
        )
        self._arranged(df).select(*self.layout.schema.names).write.insertInto(
            self._pending
        )
        self.spark.sql(
            f"ALTER TABLE {self._pending} SET TBLPROPERTIES ('{_COMPLETE_PROPERTY}' = 'true')"
        )
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        if not self.spark.catalog.tableExists(self._pending):
            return
        if self._is_marked(self._pending, _COMPLETE_PROPERTY):
            self._insert(self.spark.table(self._pending), overwrite=True)
        self.spark.sql(f"DROP TABLE {self._pending}")

    def _is_marked(self, table_name: str, property_name: str) -> bool:
        return property_name in dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
        )


def build_partition_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a filter on the partition ``columns`` that matches the values present in ``df``."""
    if not columns:
        return lit(True)
    label = _partition_label(columns)
    label_rows = df.select(*columns).distinct().select(label).collect()
    return label.isin([row[0] for row in label_rows])


def sql_literal(text: str | None) -> str:
    """Return ``text`` as a Spark SQL literal."""
    if text is None:
        return "null"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _isolate_task_output(spark: SparkSession) -> None:
    """Give this session's writes a temporary directory that no earlier application has used.

    Hadoop commits everything in ``_temporary/ATTEMPT``, and Spark leaves the attempt ID at 0,
    so a write would otherwise also commit task output left behind by a killed application.
    """
    if spark.conf.get(_ATTEMPT_ID_CONF, None) is None:
        spark.conf.set(_ATTEMPT_ID_CONF, 1 + secrets.randbits(30))


def _partition_label(columns: Sequence[str]) -> Column:
    """Encode a row's partition as JSON. Only partition columns are read, so pruning applies."""
    if not columns:
        return lit("{}")
    values = struct(*(col(name).cast("string").alias(name) for name in columns))
    return to_json(values, {"ignoreNullFields": "false"})


def _parse_partition(path: str) -> PartitionSpec:
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


def _partition_clause(partition: PartitionSpec) -> str:
    values = (
        f"{identifier(name)} = {sql_literal(value)}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(values)})"
