"""Column profiling queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetscope.operators.sampling import sample_to_target_sizes
from fleetscope.profiling import exact, sketches
from fleetscope.profiling.star import Dimension, star_statistics
from fleetscope.sources.inputs import read_input
from fleetscope.sources.schemas import AUDIT_RECORD_KEY
from fleetscope.statements.events import TRACED_METRICS, filter_by_record_type

_EVENT_COLUMNS = (
    """hostname record_type appl_id appl_name stmt_text stmt_value_data event_id
    uow_id act_exec_time user_cpu_time""".split()
)
_COUNTER_COLUMNS = """rows_read table_scans rows_inserted rows_updated rows_deleted
    overflow_accesses lock_wait_time""".split()


def column_basic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, lowest and highest values, and mean length of event monitor columns."""
    counts_df = exact.value_counts(
        read_input(spark, data_dir, "monitor_events"), _EVENT_COLUMNS
    )
    return exact.basic_statistics(counts_df, _EVENT_COLUMNS)


def column_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each event monitor column."""
    counts_df = exact.value_counts(
        read_input(spark, data_dir, "monitor_events"), _EVENT_COLUMNS
    )
    return exact.frequent_values(counts_df)


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twenty exact quantile boundaries of each table counter."""
    counts_df = exact.value_counts(
        read_input(spark, data_dir, "table_samples"), _COUNTER_COLUMNS
    )
    boundary = col("col_value").cast("bigint").alias("boundary")
    return exact.quantiles(counts_df).select(
        "column_name", "seqno", boundary, "rows_at_or_below"
    )


def column_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct combinations in groups of table sample columns to measure correlation."""
    groups = [
        ["tabschema", "tabname"],
        ["hostname", "member"],
        ["hostname", "ts"],
        ["tbsp_id", "index_tbsp_id"],
        ["hostname", "tabschema", "tabname", "data_partition_id"],
    ]
    return exact.group_statistics(read_input(spark, data_dir, "table_samples"), groups)


def star_view_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile part and supplier columns over their join with the ``lineitem`` fact table."""
    return star_statistics(
        read_input(spark, data_dir, "lineitem"),
        [
            Dimension(read_input(spark, data_dir, "part"), "p_partkey", "l_partkey"),
            Dimension(
                read_input(spark, data_dir, "supplier"), "s_suppkey", "l_suppkey"
            ),
        ],
        columns=["p_brand", "p_type", "p_size", "s_nationkey"],
        groups=[["s_nationkey", "p_type"]],
    )


def approximate_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct statements, applications and executions per host and fleet-wide."""
    column_groups = [
        ["executable_id"],
        ["stmt_text"],
        ["appl_id"],
        ["stmt_value_data"],
        ["appl_id", "uow_id", "activity_id"],
    ]
    events_df = read_input(spark, data_dir, "monitor_events")
    return sketches.estimate_distinct_counts(events_df, "hostname", column_groups)


def approximate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate twenty quantile boundaries of execution time, CPU and page reads per host."""
    executions_df = filter_by_record_type(
        read_input(spark, data_dir, "monitor_events"), TRACED_METRICS
    )
    columns = ["act_exec_time", "user_cpu_time", "pool_data_l_reads"]
    return sketches.estimate_quantiles(executions_df, "hostname", columns)


def sized_bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic samples of about five million and about a thousand audit records."""
    audit_df = read_input(spark, data_dir, "audit_records")
    return sample_to_target_sizes(
        audit_df, AUDIT_RECORD_KEY, targets=[5_000_000, 1_000]
    ).select("target_rows", *AUDIT_RECORD_KEY, "rate", "record_text")
