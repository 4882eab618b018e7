"""Trend reports over the input tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.times import SECONDS_PER_HOUR
from fleetscope.sources.inputs import read_input
from fleetscope.sources.store import Store
from fleetscope.trends import daily, forecast, intervals, silences
from fleetscope.trends.baseline import Baseline, filter_latest_poll, most_read_since

BASELINE_TIME = datetime(2025, 2, 1)


def table_delta_since_baseline(
    spark: SparkSession, data_dir: str, baseline_time: datetime = BASELINE_TIME
) -> DataFrame:
    """Capture a baseline of table counters and report each table's deltas against it."""
    samples = read_input(spark, data_dir, "table_samples")
    baseline = Baseline(Store.scratch(spark, "baseline"))
    baseline.capture(samples, before=baseline_time)
    return baseline.report(samples)


def table_delta_after_reset(
    spark: SparkSession, data_dir: str, baseline_time: datetime = BASELINE_TIME
) -> DataFrame:
    """Capture and reset a baseline, so the report shows each table's cumulative counters."""
    samples = read_input(spark, data_dir, "table_samples")
    baseline = Baseline(Store.scratch(spark, "baseline"))
    baseline.capture(samples, before=baseline_time)
    baseline.reset()
    return baseline.report(samples)


def most_read_tables_since_baseline(
    spark: SparkSession, data_dir: str, baseline_time: datetime = BASELINE_TIME
) -> DataFrame:
    """List each host's 15 most-read tables since the baseline, with their sizes."""
    samples = read_input(spark, data_dir, "table_samples")
    catalog = read_input(spark, data_dir, "catalog_tables")
    return most_read_since(
        filter_latest_poll(samples), filter_latest_poll(samples, baseline_time), catalog
    )


def table_interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative table counters to deltas between consecutive polls."""
    return intervals.compute_table_deltas(read_input(spark, data_dir, "table_samples"))


def throughput_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commits, rollbacks and completed activities per second."""
    return intervals.compute_throughput(read_input(spark, data_dir, "db_samples"))


def interval_wait_summary(
    spark: SparkSession, data_dir: str, interval_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarise client idle, wait and compile time per host and period (hourly by default)."""
    return intervals.summarise_waits(
        read_input(spark, data_dir, "db_samples"), interval_s
    )


def daily_bufferpool_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buffer pool's daily hit ratio."""
    return daily.bufferpool_hit_ratio(read_input(spark, data_dir, "db_samples"))


def daily_fleet_top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top five statements by CPU usage across the fleet."""
    return daily.fleet_top_statements(read_input(spark, data_dir, "stmt_samples"))


def daily_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise standby replication lag per host and day."""
    return daily.replication_lag(read_input(spark, data_dir, "db_samples"))


def tablespace_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tablespace's size and when its free pages run out."""
    return forecast.forecast_tablespace_growth(
        read_input(spark, data_dir, "db_samples")
    )


def table_last_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's last read and write times to identify idle tables."""
    return silences.compute_last_use(read_input(spark, data_dir, "table_samples"))


def daily_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polling gaps and late-arriving samples per host and day."""
    return silences.compute_poll_coverage(read_input(spark, data_dir, "db_samples"))
