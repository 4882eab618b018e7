"""Read live databases over JDBC, with predicate pushdown and column pruning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from fleetscope.functions.times import timestamp_literal
from fleetscope.operators.rows import conform_columns, union_by_name
from fleetscope.session import checkpoint, run_concurrently
from fleetscope.sources import schemas
from fleetscope.sources.inputs import NO_FILTER, Selection
from fleetscope.sources.schemas import (
    DB_SAMPLE_KEY,
    INPUT_SCHEMAS,
    build_schema,
    strings,
)
from fleetscope.sources.store import TableLayout, Store

_DATABASES_PER_GROUP = 32
_FAILURES_LAYOUT = TableLayout(
    build_schema(
        strings("hostname purpose error"), schemas.fields(TimestampType(), "logged_at")
    )
)


@dataclass(frozen=True)
class Relation:
    """A table, view or parenthesised subquery with an alias.

    If ``split_by`` names a numeric or date column, it is used as the JDBC partition column and
    the relation is read in ``connections`` parallel partitions.
    """

    name: str
    split_by: str | None = None
    connections: int = 8


@dataclass(frozen=True)
class LiveDatabase:
    """A live database and the relations that expose its counters.

    ``relations`` is keyed by the target each one populates: a sample table such as
    ``table_samples``, or a nested field of ``db_samples`` such as ``bufferpools`` or ``txlog``.
    Columns are matched by name. ``properties`` holds JDBC options, including credentials.
    """

    hostname: str
    url: str
    relations: Mapping[str, Relation] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> LiveDatabase:
        """Build an instance from parsed JSON with ``LiveDatabase`` and ``Relation`` field names."""
        relations = {
            name: Relation(**fields) for name, fields in config["relations"].items()
        }
        return cls(**{**config, "relations": relations})

    def read(self, spark: SparkSession, relation: Relation) -> DataFrame:
        """Read an entire relation and lowercase its column names."""
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        if relation.split_by:
            column = relation.split_by
            query = f"(SELECT MIN({column}) lowest, MAX({column}) highest FROM {relation.name}) b"
            bounds = spark.read.jdbc(self.url, query, properties=options).first()
            if bounds[0] is not None:
                options |= {
                    "partitionColumn": column,
                    "lowerBound": str(bounds[0]),
                    "upperBound": str(bounds[1]),
                    "numPartitions": str(relation.connections),
                }
        df = spark.read.jdbc(self.url, relation.name, properties=options)
        return df.toDF(*(name.lower() for name in df.columns))


class Fleet:
    """A set of live databases, read in batches to keep query plan size bounded.

    Read failures are recorded in the store's ``live_read_failures`` table and in
    ``failed_hosts``. They do not prevent the other databases from being read.
    """

    def __init__(
        self,
        store: Store,
        databases: Sequence[LiveDatabase],
        group_size: int = _DATABASES_PER_GROUP,
    ):
        self.spark = store.spark
        self.databases = databases
        self.group_size = group_size
        self.failures = store.table("live_read_failures", _FAILURES_LAYOUT)
        self.failed_hosts: set[str] = set()

    def read(
        self, purpose: str, read_fn: Callable[[LiveDatabase], DataFrame]
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield each batch's hosts and rows. Each database is read once, all or nothing."""

        def try_read(database: LiveDatabase) -> DataFrame | str:
            try:
                return checkpoint(read_fn(database))
            except (PySparkException, Py4JJavaError) as error:
                # Redact the JDBC URL, which may contain a password.
                return str(error).partition("\n\tat ")[0].replace(database.url, "<url>")

        for start in range(0, len(self.databases), self.group_size):
            batch = self.databases[start : start + self.group_size]
            results = run_concurrently(
                self.spark, [partial(try_read, db) for db in batch]
            )
            host_results = [(db.hostname, result) for db, result in zip(batch, results)]
            if errors := {
                host: result for host, result in host_results if isinstance(result, str)
            }:
                self._note(purpose, errors)
            if successes := [
                (host, result) for host, result in host_results if host not in errors
            ]:
                yield [host for host, _ in successes], union_by_name(
                    df for _, df in successes
                )

    def _note(self, purpose: str, errors: Mapping[str, str]) -> None:
        self.failed_hosts |= errors.keys()
        errors_df = self.spark.createDataFrame(
            list(errors.items()), "hostname string, error string"
        )
        metadata_cols = {"purpose": lit(purpose), "logged_at": current_timestamp()}
        self.failures.append(errors_df.withColumns(metadata_cols))


def poll(
    spark: SparkSession,
    database: LiveDatabase,
    source: str,
    at: datetime,
    selection: Selection = NO_FILTER,
) -> DataFrame:
    """Read the counters of ``database`` as rows of the sample table ``source``.

    Missing hostname and timestamp columns default to the database's hostname and ``at``. Other
    missing columns are null. Counters change between reads, so checkpoint or store the result
    before using it more than once.
    """

    def read_with_defaults(relation_key: str) -> DataFrame:
        df = database.read(spark, database.relations[relation_key])
        defaults = {
            "hostname": lit(database.hostname),
            "ts": timestamp_literal(at),
            "received_at": timestamp_literal(at),
        }
        missing_cols = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        return selection.narrow(df.withColumns(missing_cols))

    schema = INPUT_SCHEMAS[source]
    samples_df = read_with_defaults(source)
    for schema_field in schema:
        if (
            isinstance(schema_field.dataType, (ArrayType, StructType))
            and schema_field.name in database.relations
        ):
            samples_df = samples_df.join(
                _nest_by_sample(read_with_defaults(schema_field.name), schema_field),
                list(DB_SAMPLE_KEY),
                "left",
            )
    return samples_df.select(*conform_columns(samples_df, schema))


def _nest_by_sample(df: DataFrame, nested_field: StructField) -> DataFrame:
    """Aggregate the rows of each database sample into the array or struct ``nested_field``."""
    if isinstance(nested_field.dataType, ArrayType):
        element = struct(*conform_columns(df, nested_field.dataType.elementType))
        agg_expr = sort_array(collect_list(element))
    else:
        agg_expr = F.max(struct(*conform_columns(df, nested_field.dataType)))
    return df.groupBy(*DB_SAMPLE_KEY).agg(agg_expr.alias(nested_field.name))
