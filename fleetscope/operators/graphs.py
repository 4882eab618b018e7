"""Reachability in many directed graphs at once, computed with iterative joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, broadcast, col, lit, posexplode

from fleetscope.operators.joins import fits_broadcast, lookup_join
from fleetscope.operators.rows import union_by_name
from fleetscope.session import checkpoint, checkpoint_with_metrics

# Each pass at the current stride adds this much to the hop growth factor allowed when doubling it.
_GROWTH_PER_PASS = 4


def shortest_distances(
    seeds: DataFrame, edges: DataFrame, graph_key: Sequence[str]
) -> DataFrame:
    """Compute the shortest distance from the seeds to every reachable node; cycles are allowed.

    ``graph_key`` names the columns that identify a graph. Besides those, ``edges`` has
    ``source`` and ``target``, and ``seeds`` has ``node`` and any label columns. The result has
    the columns of ``seeds`` and ``distance``: one row per label and reachable node, with
    the seeds themselves at distance 0.

    The search is breadth-first with a doubling stride, so a chain of length n takes about
    log2(n) passes. In a dense graph long hops would link all pairs of nodes, so doubling is
    deferred until the passes have cost about as much as it would; such graphs are shallow and
    converge first. Converged graphs are excluded from later passes.
    """
    key_cols = seeds.columns
    edges = edges.select(*graph_key, col("source").alias("node"), "target")
    hops = checkpointed_hops = checkpoint(edges.distinct())
    visited = checkpoint(seeds.distinct().withColumn("distance", lit(0)))
    stride = 1
    depth = 0
    allowed_growth = 0
    converged_dfs = []
    while True:
        frontier = visited.filter(col("distance") > depth - stride)
        reached = lookup_join(frontier, hops, [*graph_key, "node"]).withColumns(
            {"node": col("target"), "distance": col("distance") + stride}
        )
        candidates = visited.unionByName(reached.drop("target"))
        min_distances = candidates.groupBy(*key_cols).agg(
            F.min("distance").alias("distance")
        )
        depth += stride
        visited, active_graphs = checkpoint_iteration(
            min_distances, col("distance") == depth, graph_key
        )
        if active_graphs is None:
            return checkpoint(union_by_name([visited, *converged_dfs]))
        converged_dfs.append(
            lookup_join(visited, active_graphs, graph_key, "left_anti")
        )
        visited, hops = (
            lookup_join(df, active_graphs, graph_key, "left_semi")
            for df in (visited, checkpointed_hops)
        )
        allowed_growth += _GROWTH_PER_PASS
        n_hops, n_two_hop_paths = count_hops(hops, graph_key)
        if n_two_hop_paths <= allowed_growth * n_hops:
            hops = checkpointed_hops = checkpoint(_two_hop_edges(hops, graph_key))
            stride, allowed_growth = stride * 2, 0


def checkpoint_iteration(
    df: DataFrame, is_active: Column, graph_key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``df`` checkpointed and the keys of graphs with an active row (None if none)."""
    size_check = fits_broadcast(graph_key, where=is_active)
    df, any_active, can_broadcast = checkpoint_with_metrics(
        df, bool_or(is_active), size_check
    )
    if not any_active:
        return df, None
    active_graphs = df.filter(is_active).select(*graph_key)
    return df, broadcast(active_graphs) if can_broadcast else active_graphs.distinct()


def count_hops(hops: DataFrame, graph_key: Sequence[str]) -> tuple[int, float]:
    """Count the ``(node, target)`` hops and, using node degrees, the two-hop paths."""
    endpoints = hops.select(
        *graph_key, posexplode(array("node", "target")).alias("arrives", "end")
    )
    degrees = endpoints.groupBy(*graph_key, "end").agg(
        F.sum("arrives").alias("arriving"), F.sum(1 - col("arrives")).alias("leaving")
    )
    n_two_hop_paths = F.sum(col("arriving").cast("double") * col("leaving"))
    return tuple(
        count or 0 for count in degrees.agg(F.sum("leaving"), n_two_hop_paths).first()
    )


def _two_hop_edges(hops: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    first_hops = hops.select(
        *graph_key, col("node").alias("start"), col("target").alias("node")
    )
    two_hop_paths = lookup_join(first_hops, hops, [*graph_key, "node"])
    return two_hop_paths.select(
        *graph_key, col("start").alias("node"), "target"
    ).distinct()
