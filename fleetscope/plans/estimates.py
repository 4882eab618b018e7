"""Optimizer cardinality estimation errors by table and index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    rtrim,
    struct,
    transform,
)

from fleetscope.operators.joins import lookup_join
from fleetscope.operators.ranking import add_preceding_sum
from fleetscope.plans.details import actual_rows, estimated_outputs
from fleetscope.plans.tree import OPERATOR_KEY
from fleetscope.session import checkpoint

_OBJECT_KEY = ("hostname", "object_name")


def misestimated_objects(operators: DataFrame) -> DataFrame:
    """Summarize the cardinality error factors (q-errors) of the operators that read each object.

    Only operators with both an estimated and an actual row count are included. Counts below 1 are
    treated as 1. The worst operator has the largest factor, with ties broken by the latest plan.
    """
    estimate, actual = (
        greatest(name, lit(1)) for name in ("output_rows", "actual_rows")
    )
    object_names = transform(
        array_compact("streams.object_name"), lambda name: rtrim(name)
    )
    object_name = explode(array_distinct(object_names)).alias("object_name")
    object_reads = operators.select(*OPERATOR_KEY, actual_rows(), object_name)
    error_factors = checkpoint(
        lookup_join(object_reads, estimated_outputs(operators), OPERATOR_KEY)
        .dropna(subset=["output_rows", "actual_rows"])
        .withColumn("factor", greatest(estimate, actual) / least(estimate, actual))
    )
    plan_age = lit("1970-01-01").cast("timestamp_ntz") - col("explain_time")
    sort_key = struct(
        -col("factor"), plan_age, "explain_requester", "operator_id", "explain_time"
    )
    object_stats = error_factors.groupBy(*_OBJECT_KEY).agg(
        count("*").alias("operators"),
        count_distinct("explain_requester", "explain_time").alias("plans"),
        count_if(estimate < actual).alias("too_low"),
        count_if(estimate > actual).alias("too_high"),
        F.max("factor").alias("max_factor"),
        F.min(sort_key).alias("worst"),
    )
    return lookup_join(
        object_stats, _median_factors(error_factors), _OBJECT_KEY
    ).select(
        *_OBJECT_KEY,
        "operators",
        "plans",
        "too_low",
        "too_high",
        "median_factor",
        "max_factor",
        col("worst.explain_requester").alias("worst_requester"),
        col("worst.explain_time").alias("worst_time"),
        col("worst.operator_id").alias("worst_operator_id"),
    )


def _median_factors(error_factors: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts, so no task holds all of an object's factors."""
    counts = error_factors.groupBy(*_OBJECT_KEY, "factor").agg(
        count("*").alias("equal")
    )
    cumulative_counts = add_preceding_sum(
        counts, _OBJECT_KEY, ["factor"], "equal", "below"
    )
    midpoints = error_factors.groupBy(*_OBJECT_KEY).agg((count("*") / 2).alias("half"))
    contains_midpoint = col("half").between(col("below"), col("below") + col("equal"))
    median_rows = lookup_join(cumulative_counts, midpoints, _OBJECT_KEY).filter(
        contains_midpoint
    )
    return median_rows.groupBy(*_OBJECT_KEY).agg(avg("factor").alias("median_factor"))
