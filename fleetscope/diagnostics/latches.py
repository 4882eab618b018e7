"""Contention analysis for latches, the database's short-lived internal locks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, when

from fleetscope.diagnostics.dumps import parse_valid_lines, with_application_handle
from fleetscope.operators.graphs import shortest_distances
from fleetscope.operators.joins import lookup_join
from fleetscope.session import checkpoint
from fleetscope.sources.schemas import POLL_KEY

_NO_WAITER = 0


def contention(dumps: DataFrame) -> DataFrame:
    """Count latch samples per host, latch type, holding application and waiting application."""
    waiter = nullif("waiter", lit(_NO_WAITER)).alias("waiter")
    sample_counts = (
        parse_valid_lines(dumps, "latches")
        .groupBy(*POLL_KEY, "latchtype", "holder", waiter)
        .count()
    )
    sample_counts = with_application_handle(
        sample_counts, dumps, "holder", "holder_handle"
    )
    sample_counts = with_application_handle(
        sample_counts, dumps, "waiter", "waiter_handle"
    )
    contended_count = when(col("waiter").isNotNull(), col("count")).otherwise(0)
    return sample_counts.groupBy(
        "hostname", "latchtype", "holder_handle", "waiter_handle"
    ).agg(
        F.sum("count").alias("samples"),
        F.sum(contended_count).alias("contended_samples"),
    )


def root_blockers(dumps: DataFrame) -> DataFrame:
    """Find the roots of the wait-for graph: threads that block others but are not blocked.

    Reports each root's direct waiter count, total blocked thread count and longest wait chain
    length. Threads that only wait for each other in a cycle have no root.
    """
    wait_edges = checkpoint(
        parse_valid_lines(dumps, "latches")
        .filter(col("waiter") != _NO_WAITER)
        .select(*POLL_KEY, col("holder").alias("source"), col("waiter").alias("target"))
        .distinct()
    )
    holders = wait_edges.select(*POLL_KEY, col("source").alias("node")).distinct()
    waiters = wait_edges.select(*POLL_KEY, col("target").alias("node")).distinct()
    roots = lookup_join(holders, waiters, [*POLL_KEY, "node"], "left_anti")
    distances = shortest_distances(
        roots.withColumn("root_thread", col("node")), wait_edges, POLL_KEY
    )
    chain_stats = distances.groupBy(*POLL_KEY, "root_thread").agg(
        count_if(col("distance") == 1).alias("direct_waiters"),
        count_if(col("distance") > 0).alias("blocked_threads"),
        F.max("distance").alias("chain_length"),
    )
    return with_application_handle(
        chain_stats, dumps, "root_thread", "root_handle"
    ).select(
        *POLL_KEY,
        "root_thread",
        "root_handle",
        "direct_waiters",
        "blocked_threads",
        "chain_length",
    )
