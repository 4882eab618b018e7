"""Calibration of optimizer cost estimates against measured execution time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, exp, log, regr_slope, when

from fleetscope.operators.ranking import first_per_group
from fleetscope.session import checkpoint
from fleetscope.sources.schemas import CACHE_ENTRY_KEY, MEMBER
from fleetscope.statements.columns import executable_hex


def calibrate_costs(statements_df: DataFrame, max_slowdown: float = 5.0) -> DataFrame:
    """Predict each cache entry's time per execution from its cost, and flag slow outliers.

    A single power law is fitted to the latest samples of the whole fleet using log-log
    least-squares regression. An entry more than ``max_slowdown`` times slower than predicted is
    flagged as underestimated, which usually indicates stale statistics.
    """
    cost = col("query_cost_estimate")
    exec_time = col("stmt_exec_time")
    executions = col("num_exec_with_metrics")
    measurements_df = checkpoint(
        first_per_group(statements_df, CACHE_ENTRY_KEY, [desc("ts")])
        .filter((cost > 0) & (exec_time > 0) & (executions > 0))
        .select(
            *MEMBER, executable_hex(), cost, (exec_time / executions).alias("actual_ms")
        )
    )
    x, y = log(cost), log("actual_ms")
    slope = when(F.min(x) < F.max(x), regr_slope(y, x)).otherwise(0.0)
    fit = measurements_df.agg(
        slope.alias("slope"), avg(x).alias("x"), avg(y).alias("y")
    ).first()
    return (
        measurements_df.withColumn("predicted_ms", exp((x - fit.x) * fit.slope + fit.y))
        .withColumn("slowdown", col("actual_ms") / col("predicted_ms"))
        .withColumn("underestimated", col("slowdown") > max_slowdown)
    )
