"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetscope.session import checkpoint
from fleetscope.sources.schemas import INPUT_SCHEMAS

START = datetime(2025, 1, 10)


class Stopped(Exception):
    """Raised by a test to stop a job at a chosen point."""


def data_dir(name: str) -> str:
    """Return the directory of a generated dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def time_at(minutes: float = 0, days: int = 0) -> datetime:
    """Return ``START`` offset by the given minutes and days."""
    return START + timedelta(days=days, minutes=minutes)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input DataFrame from dicts; omitted fields, including nested ones, are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_parquet(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write ``rows`` to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df`` as a multiset of row tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def track_checkpoint_sizes(monkeypatch, *modules: ModuleType) -> list[int]:
    """Patch ``checkpoint`` in ``modules`` and return a list that records each call's row count."""
    sizes = []

    def checkpoint_and_count(df: DataFrame) -> DataFrame:
        sizes.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    for module in modules:
        monkeypatch.setattr(module, "checkpoint", checkpoint_and_count)
    return sizes


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
