"""Query plan reports built from the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.plans import details, estimates, report, tree
from fleetscope.sources.inputs import read_input


def plan_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth and path from the root for each operator in each stored plan."""
    return tree.traverse_plans(read_input(spark, data_dir, "plan_operators"))


def plan_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's input rows with its estimated and actual output rows."""
    return details.compare_cardinalities(read_input(spark, data_dir, "plan_operators"))


def plan_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label operators as unique, top-n, reverse scans, outer joins or aggregation stages."""
    return details.annotate_operators(read_input(spark, data_dir, "plan_operators"))


def plan_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plan's predicates as aligned lines, numbered by operator and evaluation order."""
    return details.format_predicate_lines(read_input(spark, data_dir, "plan_operators"))


def plan_text_report(
    spark: SparkSession, data_dir: str, latest_only: bool = False
) -> DataFrame:
    """Render stored plans as aligned text, with row counts, costs and predicates."""
    return report.render_text_report(
        read_input(spark, data_dir, "plan_operators"), latest_only
    )


def misestimated_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cardinality estimation errors per table and index across all plans."""
    return estimates.misestimated_objects(read_input(spark, data_dir, "plan_operators"))
