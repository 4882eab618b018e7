"""Tests that sketch and sample estimates stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, expr, lit, when

from fleetscope.operators.sampling import sample_to_target_sizes
from fleetscope.profiling import exact, queries, sketches
from fleetscope.profiling.adaptive import adaptive_statistics
from fleetscope.sources.schemas import AUDIT_RECORD_KEY
from tests.support import collect_row_counts


def assert_are_quantiles(boundaries, values):
    values = sorted(values)
    assert len(boundaries) == 20 and boundaries == sorted(boundaries)
    assert boundaries[-1] == values[-1]
    tolerance = 0.01 * len(values) + 1
    for seqno, boundary in enumerate(boundaries, start=1):
        min_rank = bisect_left(values, boundary) + 1
        max_rank = bisect_right(values, boundary)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= seqno * len(values) / 20 <= max_rank + tolerance


def test_sketches_handle_large_values_nulls_and_empty_input(spark):
    large_value_col = (2**63 - 1 - col("id") * 3).alias("huge")
    df = spark.range(300_000).select(
        lit("h").alias("host"), large_value_col, lit(None).alias("void")
    )
    quantiles_df = sketches.estimate_quantiles(df, "host", ["huge", "void"]).orderBy(
        "seqno"
    )
    assert_are_quantiles(
        [row.boundary for row in quantiles_df.collect()],
        [2**63 - 1 - n * 3 for n in range(300_000)],
    )
    for row in sketches.estimate_distinct_counts(
        df, "host", [["huge"], ["void"]]
    ).collect():
        assert abs(row.distinct_estimate - row.filled_rows) <= 0.05 * row.filled_rows
    empty_estimates_df = sketches.estimate_distinct_counts(
        df.limit(0), "host", [["huge"]]
    )
    assert collect_row_counts(empty_estimates_df) == {(None, "huge", 0, 0): 1}


def test_only_tables_with_large_recorded_row_counts_are_sampled(spark):
    df = spark.range(200_100).select(
        "id",
        when(col("id") < 100, "small").otherwise("large").alias("name"),
        expr("CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE -1 END").alias("value"),
    )
    row_counts = {"small": 100, "large": 200_000}
    stats_df = adaptive_statistics(
        df, "name", row_counts, ["value"], ["id"], sample_from=200_000
    )
    large, small = sorted(stats_df.collect())
    assert tuple(small) == ("small", "value", False, 100, 25, 26, "-1", 50)
    assert large.sampled and large.top_value == "-1" and 5_000 < large.colcard <= 50_001
    for estimate, expected_thousands in (
        (large.card, 200),
        (large.numnulls, 50),
        (large.top_count, 100),
    ):
        assert abs(estimate - expected_thousands * 1000) <= 0.02 * 200_000


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5000)
    sample = collect_row_counts(sample_to_target_sizes(df, ["id"], [100]))
    assert sample == collect_row_counts(
        sample_to_target_sizes(df.union(df).repartition(3), ["id"], [100])
    )
    assert sample != collect_row_counts(
        sample_to_target_sizes(df, ["id"], [100], seed=1)
    )


def test_statistics_are_computed_for_empty_table(spark):
    empty_df = spark.createDataFrame([], "a bigint, b string")
    counts_df = exact.value_counts(empty_df, ["a", "b"])
    assert collect_row_counts(exact.basic_statistics(counts_df, ["a", "b"])) == Counter(
        (name, 0, 0, 0, None, None, None, None, None) for name in "ab"
    )
    assert exact.quantiles(counts_df).isEmpty()
    assert collect_row_counts(exact.group_statistics(empty_df, [["a", "b"]])) == {
        ("a,b", 0, 0, None): 1
    }
