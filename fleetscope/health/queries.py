"""Health reports over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.health import database, sessions
from fleetscope.sources.inputs import read_input


def database_read_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade read efficiency and synchronous reads, and report the statement cache hit ratio."""
    return database.read_health(read_input(spark, data_dir, "db_samples"))


def wait_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each database's wait time percentage and its breakdown by wait type."""
    return database.wait_profile(read_input(spark, data_dir, "db_samples"))


def transaction_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log write latency and log reads for currently committed data."""
    return database.log_health(read_input(spark, data_dir, "db_samples"))


def sort_spill_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sort overflows, spills and sort memory usage for each database sample."""
    return database.sort_health(read_input(spark, data_dir, "db_samples"))


def client_idle_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of client idle time to database request time."""
    return sessions.idle_ratio(read_input(spark, data_dir, "db_samples"))


def connection_sort_overflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sort overflow percentage for each connection."""
    return sessions.connection_overflows(read_input(spark, data_dir, "db_samples"))


def overflowing_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List running statements with sort overflows."""
    return sessions.overflowing_activities(read_input(spark, data_dir, "db_samples"))


def lock_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the waiter count and longest wait per lock and poll."""
    return sessions.lock_waits(read_input(spark, data_dir, "db_samples"))
