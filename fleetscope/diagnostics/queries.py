"""Diagnostic reports over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.diagnostics import backups, latches, threads
from fleetscope.sources.inputs import read_input


def concurrent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions running each statement concurrently."""
    return threads.concurrent_statements(read_input(spark, data_dir, "diag_dumps"))


def top_cpu_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten threads by CPU time between consecutive dumps."""
    return threads.top_cpu(read_input(spark, data_dir, "diag_dumps"))


def latch_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count latch samples per latch type and holder/waiter application pair."""
    return latches.contention(read_input(spark, data_dir, "diag_dumps"))


def latch_root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocking threads of latch wait chains."""
    return latches.root_blockers(read_input(spark, data_dir, "diag_dumps"))


def backup_worker_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse backup logs into one row per worker, with idle time and data percentages."""
    return backups.worker_statistics(read_input(spark, data_dir, "diag_dumps"))
