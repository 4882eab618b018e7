"""Traversal of stored query plans: every path from a plan's root to its operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    element_at,
    explode,
    lit,
    size,
    transform,
    trim,
)

from fleetscope.functions.text import pad_left
from fleetscope.operators.graphs import count_hops, checkpoint_iteration
from fleetscope.operators.joins import lookup_join
from fleetscope.session import checkpoint
from fleetscope.sources.schemas import PLAN_KEY

ROOT_OPERATOR_ID = 1
MAX_DEPTH = 100
OPERATOR_KEY = (*PLAN_KEY, "operator_id")
_SPANS_PER_EDGE = 4
_REQUESTER_KEY = ("hostname", "explain_requester")


def mark_latest(df: DataFrame, operators: DataFrame) -> DataFrame:
    """Add ``is_latest``: whether a row's plan is its requester's most recent on that host."""
    latest = operators.groupBy(*_REQUESTER_KEY).agg(
        F.max("explain_time").alias("_latest")
    )
    joined = lookup_join(df, latest, _REQUESTER_KEY)
    return joined.withColumn("is_latest", col("explain_time") == col("_latest")).drop(
        "_latest"
    )


def traverse_plans(operators: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return one row per path from each plan's root. A shared child appears under each parent.

    ``path`` lists the operator ids, zero-padded so that sorting on it gives depth-first order. A
    path stops when it revisits an operator (``is_cycle``) or reaches ``max_depth``.
    """
    trail = col("trail")
    padded_ids = transform(
        trail, lambda operator_id: pad_left(operator_id.cast("string"), 3, "0")
    )
    paths = _find_paths_from_root(operators, max_depth).select(
        *PLAN_KEY,
        array_join(padded_ids, "/").alias("path"),
        element_at(trail, -1).alias("operator_id"),
        (size(trail) - 1).alias("depth"),
        _has_cycle(trail).alias("is_cycle"),
        "is_latest",
    )
    operator_types = operators.select(
        *OPERATOR_KEY, trim("operator_type").alias("operator_type")
    )
    return lookup_join(paths, operator_types, OPERATOR_KEY, "left").select(
        *PLAN_KEY,
        "path",
        "operator_id",
        "depth",
        "is_cycle",
        "operator_type",
        "is_latest",
    )


def _find_paths_from_root(operators: DataFrame, max_depth: int) -> DataFrame:
    """Return the plan key and operator ids (``trail``) of every path from a plan's root.

    Uses path doubling. ``spans`` holds the paths of exactly ``length`` edges from any operator.
    Appending them to the deepest paths from the root finds the next ``length`` levels at once,
    and self-joining them doubles ``length``, so 100 levels take seven joins. If shared children
    would cause excessive fan-out, doubling pauses until those plans are fully traversed. This
    bounds the span count to a fixed multiple of the edge count.
    """
    trail, depth = col("trail"), size("trail") - 1
    child_streams = F.filter(
        "streams", lambda s: (s.source_id > 0) & s.object_name.isNull()
    )
    spans = operators.withColumn(
        "child", explode(array_distinct(child_streams["source_id"]))
    ).select(
        *PLAN_KEY,
        array("operator_id", "child").alias("trail"),
        lit(False).alias("from_root"),
    )
    root_paths = checkpoint(
        mark_latest(operators.select(*PLAN_KEY).distinct(), operators).withColumns(
            {"trail": array(lit(ROOT_OPERATOR_ID)), "from_root": lit(True)}
        )
    )
    length, searched_depth, max_spans = 1, 0, None
    while searched_depth < max_depth:
        endpoints = trail[0].alias("node"), element_at(trail, -1).alias("target")
        n_spans, n_doubled = count_hops(spans.select(*PLAN_KEY, *endpoints), PLAN_KEY)
        max_spans = max_spans or _SPANS_PER_EDGE * n_spans
        paths = root_paths.filter(depth > searched_depth - length)
        should_double = n_doubled <= max_spans
        if should_double:
            paths = paths.unionByName(spans, allowMissingColumns=True)
        searched_depth += length
        is_deepest = col("from_root") & (depth == searched_depth)
        extended, active_plans = checkpoint_iteration(
            _extend_paths(paths, spans, length, max_depth), is_deepest, PLAN_KEY
        )
        root_paths = root_paths.unionByName(extended.filter("from_root"))
        if active_plans is None:
            break
        if should_double:
            spans = extended.filter(~col("from_root"))
            length = 2 * length
        else:
            spans = checkpoint(lookup_join(spans, active_plans, PLAN_KEY, "left_semi"))
    return root_paths.drop("from_root")


def _extend_paths(
    paths: DataFrame, spans: DataFrame, length: int, max_depth: int
) -> DataFrame:
    """Extend each path with every span starting at its last node, never continuing past a cycle."""
    trail = col("trail")
    extendable_paths = paths.filter(
        ~_has_cycle(trail) & (size(trail) - 1 + length <= max_depth)
    )
    tails = spans.select(
        *PLAN_KEY, trail[0].alias("joint"), F.slice(trail, 2, length).alias("tail")
    )
    return (
        lookup_join(
            extendable_paths.withColumn("joint", element_at(trail, -1)),
            tails,
            [*PLAN_KEY, "joint"],
        )
        .filter(~_has_cycle(concat(trail, F.slice("tail", 1, length - 1))))
        .select(
            *PLAN_KEY,
            concat(trail, col("tail")).alias("trail"),
            "from_root",
            "is_latest",
        )
    )


def _has_cycle(trail: Column) -> Column:
    return size(array_distinct(trail)) < size(trail)
