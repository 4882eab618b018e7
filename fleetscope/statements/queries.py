"""Statement reports over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.inputs import Selection, read_input
from fleetscope.sources.store import Store
from fleetscope.statements import cache, calibration, documents, events, rankings
from fleetscope.statements.capture import SlowStatementLog


def recent_statements(
    spark: SparkSession, data_dir: str, minutes: int = 60
) -> DataFrame:
    """List the statements that entered the cache shortly before each poll."""
    return cache.recent(read_input(spark, data_dir, "stmt_samples"), minutes)


def statement_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key performance ratios of each cached dynamic statement."""
    return cache.overview(read_input(spark, data_dir, "stmt_samples"))


def statement_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cached statement's time into wait time and processing time."""
    return cache.time_profile(read_input(spark, data_dir, "stmt_samples"))


def sort_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cached statement's sorts, overflows, throttling and memory peaks."""
    return cache.sort_memory_usage(read_input(spark, data_dir, "stmt_samples"))


def cache_reuse_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of cached statement reuse for each poll."""
    return cache.reuse_histogram(
        read_input(spark, data_dir, "stmt_samples"),
        read_input(spark, data_dir, "db_samples"),
    )


def resource_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements that account for over 10% of their database's usage of any resource."""
    return rankings.resource_consumers(read_input(spark, data_dir, "stmt_samples"))


def temp_space_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each poll's top 20 statements by temporary space reads."""
    return rankings.temp_space_consumers(read_input(spark, data_dir, "stmt_samples"))


def execution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statements whose slowest execution took far longer than their average."""
    return rankings.execution_outliers(read_input(spark, data_dir, "stmt_samples"))


def top_cpu_and_io_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each poll's top five statements by CPU time and top five by I/O time."""
    return rankings.top_cpu_and_io(read_input(spark, data_dir, "stmt_samples"))


def statement_efficiency_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each poll's statements by read efficiency and by velocity."""
    return rankings.efficiency_rankings(read_input(spark, data_dir, "stmt_samples"))


def tuning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the slowest cached and captured queries as candidates for plan review."""
    return rankings.tuning_candidates(
        read_input(spark, data_dir, "stmt_samples"),
        read_input(spark, data_dir, "monitor_events"),
    )


def slowest_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the argument values of each cached statement's slowest execution."""
    return documents.slowest_run_arguments(read_input(spark, data_dir, "stmt_samples"))


def statement_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the time of each poll's most expensive statement into a metric hierarchy."""
    return documents.time_breakdown(read_input(spark, data_dir, "stmt_samples"))


def statement_cost_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statements that run far slower than their estimated cost suggests."""
    return calibration.calibrate_costs(read_input(spark, data_dir, "stmt_samples"))


def statement_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each captured statement with its argument values."""
    return events.statement_arguments(read_input(spark, data_dir, "monitor_events"))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the time, CPU and page reads of traced executions per statement."""
    return events.trace_summary(read_input(spark, data_dir, "monitor_events"))


def activity_lookup(
    spark: SparkSession,
    data_dir: str,
    text_like: str = "%POLICY%",
    executable_hex: str | None = None,
) -> DataFrame:
    """Find traced executions by ``executable_hex`` if given, or by ``text_like`` otherwise."""
    id_filter = Selection(executable_ids=[executable_hex]) if executable_hex else None
    monitor_events = read_input(spark, data_dir, "monitor_events")
    return events.find_executions(
        monitor_events, id_filter or Selection(text_like=text_like)
    )


def capture_slow_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the statements that ran over 100 seconds, with their arguments, and list them."""
    log = SlowStatementLog(Store.scratch(spark, "slow_statements"))
    log.capture(read_input(spark, data_dir, "monitor_events"))
    return log.overview()
