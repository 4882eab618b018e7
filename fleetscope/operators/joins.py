"""Joins that handle skewed keys and tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetscope.functions.columns import ColumnOrName, or_zero
from fleetscope.operators.ranking import first_per_group, top_k
from fleetscope.session import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 2**20
_FIELD_OVERHEAD_BYTES = 16
_ROWS_PER_CHUNK = 1000


def lookup_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` on the columns in ``on``, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key only if both sides are shuffled for the
    join itself, which is not the case when ``right`` was just grouped on the same columns. Also
    joining on a hash of the key forces that shuffle and gives the sort a cheap leading column.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_cols := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(f"join columns differ in type: {', '.join(mismatched_cols)}")
    right_aliases = {name: f"_their_{name}" for name in ["_key_hash", *on]}
    left, right = (df.withColumn("_key_hash", xxhash64(*on)) for df in (left, right))
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    return joined_df.drop("_key_hash", *right_aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], portion: int = _ROWS_PER_CHUNK
) -> DataFrame:
    """Run a salted inner ``lookup_join``, for keys that have many rows on both sides.

    AQE detects skew from input size, so it misses keys that are skewed only in the join output.
    Each key's ``left`` rows are salted into buckets of about ``portion`` rows, and its
    ``right`` rows are replicated to every bucket.
    """
    bucket_counts = left.groupBy(*on).agg(ceil(count("*") / portion).alias("_parts"))
    hot_keys, n_hot_keys, can_broadcast = checkpoint_with_metrics(
        bucket_counts.filter(col("_parts") > 1),
        count("*"),
        fits_broadcast(bucket_counts.columns),
    )
    if not n_hot_keys:
        return lookup_join(left, right, on)
    hot_keys = broadcast(hot_keys) if can_broadcast else hot_keys
    n_buckets = coalesce("_parts", lit(1))
    salted_left = lookup_join(left, hot_keys, on, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), n_buckets).alias("_salt")
    )
    replicated_right = lookup_join(right, hot_keys, on, "left").select(
        *right.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_salt")
    )
    return lookup_join(salted_left, replicated_right, [*on, "_salt"]).drop("_salt")


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within ``limit_bytes``.

    This avoids shuffling the large side of a join when Spark's own size estimate is far too
    high, as it is after an aggregation. Measuring evaluates ``df``, so checkpoint it if expensive.
    """
    can_broadcast = df.agg(fits_broadcast(df.columns, limit_bytes)).first()[0]
    return broadcast(df) if can_broadcast else df


def fits_broadcast(
    columns: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    where: Column | bool = True,
) -> Column:
    """Return an aggregate testing whether ``columns`` of rows matching ``where`` fit the limit."""
    row_bytes = octet_length(
        struct(*columns).cast("string")
    ) + _FIELD_OVERHEAD_BYTES * len(columns)
    return or_zero(F.sum(when(lit(where), row_bytes))) <= limit_bytes


def top_n_per_parent(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int = 3,
) -> DataFrame:
    """Join each parent to its top ``n`` children by ``order_by``, with their rank in ``place``.

    Children are ranked before the join, so a parent's other children are never shuffled.
    """
    return parents.join(top_k(children, on, order_by, n), list(on))


def join_first_match(
    df: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Join each row to its first matching candidate by ``order_by``, dropping unmatched rows."""
    return df.join(first_per_group(candidates, on, order_by), list(on))


def parameter_sweep_join(
    df: DataFrame,
    parameters: DataFrame,
    equal: tuple[str, str],
    greater: tuple[str, str],
) -> DataFrame:
    """Evaluate ``column = ? AND column > ?`` for every row of ``parameters`` in one join.

    ``equal`` and ``greater`` each name a column of ``df`` and its parameter. Rows at or below the
    minimum threshold cannot match any parameter set, so that filter is pushed down to the scan.
    """
    (key_col, key_param), (value_col, threshold_param) = equal, greater
    min_threshold = parameters.agg(F.min(threshold_param)).first()[0]
    condition = (col(key_col) == col(key_param)) & (
        col(value_col) > col(threshold_param)
    )
    return df.filter(col(value_col) > lit(min_threshold)).join(parameters, condition)
