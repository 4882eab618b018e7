"""Capacity forecasts from the history of tablespace sizes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, regr_slope, when

from fleetscope.functions.times import MICROS_PER_DAY, micros_between, timestamp_literal
from fleetscope.operators.rows import explode_first_entries
from fleetscope.sources.schemas import DB_SAMPLE_KEY, MEMBER

# The fit is independent of the origin; a recent one preserves more floating-point precision.
_TIME_ORIGIN = datetime(2025, 1, 1)


def forecast_tablespace_growth(
    samples: DataFrame, horizon_days: int = 30, min_pages_per_day: float = 0.001
) -> DataFrame:
    """Forecast each tablespace's used pages by linear regression.

    ``forecast_pages`` is the predicted value ``horizon_days`` after the last sample.
    ``days_until_full`` is null for a tablespace growing slower than ``min_pages_per_day``.
    The fit is a plain aggregation, so no tablespace's history is collected on a single node.
    """
    tablespaces_with_usage = F.filter(
        "tablespaces", lambda entry: entry.tbsp_used_pages.isNotNull()
    )
    points = explode_first_entries(
        samples,
        DB_SAMPLE_KEY,
        tablespaces_with_usage,
        "tbsp_name",
        used="tbsp_used_pages",
        free="tbsp_free_pages",
    )
    used_pages = col("used")
    slope = when(F.min(used_pages) == F.max(used_pages), 0.0).otherwise(
        regr_slope(used_pages, _days_since_origin("ts"))
    )
    regression_stats = points.groupBy(*MEMBER, "tbsp_name").agg(
        count("*").alias("points"),
        F.max("ts").alias("last_ts"),
        max_by("free", "ts").alias("free_pages"),
        slope.alias("pages_per_day"),
        avg(used_pages).alias("mean_pages"),
        avg(_days_since_origin("ts")).alias("mean_day"),
    )
    growth_rate = col("pages_per_day")
    days_past_mean = _days_since_origin("last_ts") - col("mean_day") + horizon_days
    return (
        regression_stats.filter(col("points") >= 2)
        .withColumn("forecast_pages", col("mean_pages") + growth_rate * days_past_mean)
        .withColumn(
            "days_until_full",
            when(growth_rate >= min_pages_per_day, col("free_pages") / growth_rate),
        )
        .drop("mean_pages", "mean_day")
    )


def _days_since_origin(time_column: str) -> Column:
    return micros_between(timestamp_literal(_TIME_ORIGIN), time_column) / MICROS_PER_DAY
