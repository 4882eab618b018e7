"""Tests that the generic operators match brute-force results and handle data skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from fleetscope.operators import graphs
from fleetscope.operators.joins import (
    broadcast_if_small,
    many_to_many_join,
    lookup_join,
)
from fleetscope.operators.ranking import (
    add_preceding_min,
    add_row_number,
    add_preceding_sum,
    top_k,
)
from fleetscope.operators.rows import sort_without_skew
from fleetscope.operators.series import with_previous_sample
from tests.support import time_at, get_final_plan, settings, collect_row_counts

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def series(spark):
    """Return time series samples for several keys, including null, with gaps of up to weeks."""
    rng = random.Random(3)
    minutes = rng.sample([*range(300), *range(10_000, 60_000, 97)], 600)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None, str(m)]),
            time_at(m),
            rng.choice([None, *range(9)]),
        )
        for m in minutes
    ]
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, value bigint")


@pytest.fixture
def skewed(spark):
    """Return 100,000 rows, half of which share one hot key."""
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000)
    ts = expr("timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, id)")
    return spark.range(100_000, numPartitions=8).withColumns({"key": key, "ts": ts})


def largest_partition_fraction(df):
    row_counts = collect_row_counts(df.select(spark_partition_id(), "*"))
    return max(Counter(row[0] for row in row_counts).values()) / row_counts.total()


@pytest.mark.parametrize("by_day", [True, False])
def test_blockwise_aggregates_match_single_window_per_key(series, by_day):
    block = to_date("ts") if by_day else None
    result_df = add_row_number(series, ["key"], ["ts"], "number", block)
    result_df = add_preceding_sum(result_df, ["key"], ["ts"], "value", "sum", block)
    result_df = add_preceding_min(result_df, ["key"], ["ts"], "value", "least", block)
    key_window = Window.partitionBy("key").orderBy("ts")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = series.select(
        "*",
        row_number().over(key_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.min("value").over(preceding_window),
    )
    assert collect_row_counts(result_df) == collect_row_counts(expected_df)


def test_previous_sample_matches_lag_across_days_and_gaps(series):
    key_window = Window.partitionBy("key").orderBy("ts")
    expected_df = series.select("*", lag(struct("ts", "value")).over(key_window))
    assert collect_row_counts(
        with_previous_sample(series, ["key"], ["value"])
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: add_row_number(df, ["key"], ["id"], "number"),
        lambda df: add_row_number(df, ["key"], ["id"], "number", shiftright("id", 10)),
        lambda df: with_previous_sample(df, ["key"], ["id"]),
        lambda df: sort_without_skew(df.select("key"), ["key"]),
    ],
    ids=[
        "numbered in ranges",
        "numbered in blocks",
        "previous sample",
        "sorted copies",
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, skewed, operator):
    with settings(spark, SMALL_PARTITIONS):
        assert largest_partition_fraction(operator(skewed)) < 0.25


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        assert "skew=true" not in get_final_plan(skewed.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(lookup_join(skewed, counts_df, ["key"]))


def test_lookup_join_is_null_safe_and_rejects_mismatched_key_types(series):
    assert (
        lookup_join(series, series.groupBy("key").count(), ["key"]).count()
        == series.count()
    )
    with pytest.raises(TypeError, match="value"):
        lookup_join(series, series.select(col("value").cast("int")), ["value"])


def test_many_to_many_join_avoids_output_skew(spark, skewed):
    members_df = skewed.filter("id < 4000").select("key", col("id").alias("member"))
    grants_df = skewed.filter("id < 40").select("key", col("id").alias("granted"))
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unsalted_df = members_df.join(grants_df, "key")
        salted_df = many_to_many_join(members_df, grants_df, ["key"], portion=20)
        assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)
        assert (
            largest_partition_fraction(salted_df)
            < 0.25
            < largest_partition_fraction(unsalted_df)
        )


def test_table_is_broadcast_only_within_size_limit(spark, skewed):
    keys_df = skewed.select("key").distinct()
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_final_plan(
            lookup_join(skewed, broadcast_if_small(keys_df), ["key"])
        )
        assert "Broadcast" not in get_final_plan(
            lookup_join(skewed, broadcast_if_small(keys_df, 99), ["key"])
        )


def test_top_k_is_applied_before_the_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_final_plan(
        top_k(skewed, ["key"], ["id"], 3)
    )


def bfs_distances(edges, start):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for successor in successors[node] - distances.keys():
            distances[successor] = distances[node] + 1
            queue.append(successor)
    return distances


def random_edges(n_nodes, n_edges):
    rng = random.Random(n_nodes)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


@pytest.mark.parametrize(
    "shapes, most_checkpoints",
    [
        (
            {
                "ring": [(n, (n + 1) % 300) for n in range(300)],
                "sparse": random_edges(60, 70),
            },
            20,
        ),
        ({"dense": random_edges(200, 2000), "loop": [(0, 0), (1, 0), (0, 1)]}, 8),
        (
            {
                "chain": [(n, n + 1) for n in range(100)],
                "dense": random_edges(200, 2000),
            },
            22,
        ),
        ({"empty": []}, 3),
    ],
    ids=["deep", "dense", "deep beside dense", "empty"],
)
def test_shortest_distances_match_breadth_first_search(
    spark, monkeypatch, shapes, most_checkpoints
):
    original_checkpoint = graphs.checkpoint
    checkpoint_calls = []
    monkeypatch.setattr(
        graphs,
        "checkpoint",
        lambda df: checkpoint_calls.append(1) or original_checkpoint(df),
    )
    edges = [
        (name, *edge) for name, graph_edges in shapes.items() for edge in graph_edges
    ]
    seeds = [(name, start, start) for name in shapes for start in (0, 5, 5)]
    distances_df = graphs.shortest_distances(
        spark.createDataFrame(seeds, "graph string, start int, node int"),
        spark.createDataFrame(edges, "graph string, source int, target int"),
        ["graph"],
    )
    assert collect_row_counts(distances_df) == {
        (name, start, node, distance): 1
        for name, start, _ in seeds
        for node, distance in bfs_distances(shapes[name], start).items()
    }
    assert len(checkpoint_calls) <= most_checkpoints
