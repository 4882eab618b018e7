"""Deterministic Bernoulli sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def uniform_hash(key_cols: Sequence[str], seed: int = 0) -> Column:
    """Hash ``key_cols`` and ``seed`` to a uniformly distributed number in [0, 1).

    Unlike ``rand`` it ignores row order and partitioning, so a retried task samples the same rows.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def sample_to_target_sizes(
    df: DataFrame,
    key_cols: Sequence[str],
    targets: Sequence[int] = (5_000_000,),
    seed: int = 0,
) -> DataFrame:
    """For each size in ``targets``, sample approximately that many distinct rows.

    Rows with the same key must be exact duplicates. The result adds ``target_rows`` and ``rate``,
    the sampling probability. Only sampled rows are shuffled with all their columns.
    """
    population_size = max(df.select(*key_cols).distinct().count(), 1)
    sample_specs = [
        struct(
            lit(target).cast("bigint").alias("target_rows"),
            lit(min(target / population_size, 1.0)).alias("rate"),
        )
        for target in targets
    ]
    sampled_df = df.filter(
        uniform_hash(key_cols, seed) < max(targets) / population_size
    ).distinct()
    return sampled_df.select(inline(array(*sample_specs)), "*").filter(
        uniform_hash(key_cols, seed) < col("rate")
    )
