"""Human-readable text reports for stored query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    lpad,
    posexplode,
    rpad,
    size,
    split,
    struct,
    when,
)

from fleetscope.functions.text import or_empty, pad_left
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.ranking import add_row_number
from fleetscope.plans.details import (
    compare_cardinalities,
    operator_labels,
    format_predicate_lines,
)
from fleetscope.plans.tree import OPERATOR_KEY, mark_latest, traverse_plans
from fleetscope.session import checkpoint
from fleetscope.sources.schemas import PLAN_KEY

# Maps each column of the operator table to its header.
_COLUMN_HEADERS = {
    "id": "Id",
    "operation": "Operation",
    "estimated": "Estimated rows",
    "actual": "Actual rows",
    "cost": "Cost",
}


def render_text_report(operators: DataFrame, latest_only: bool = False) -> DataFrame:
    """Render every plan, or only each requester's latest plan, as numbered lines of text.

    The ``operators`` section is a table with operators indented under their parents. It has an
    actual rows column only if any were measured. The ``predicates`` section follows it.
    """
    if latest_only:
        operators = checkpoint(mark_latest(operators, operators).filter("is_latest"))
    lines = _render_operator_section(operators).unionByName(
        _render_predicate_section(operators)
    )
    return add_row_number(lines, PLAN_KEY, ["section", "position"], "line_no").select(
        *PLAN_KEY, col("line_no").cast("int"), "section", "operator_id", "line"
    )


def _render_operator_section(operators: DataFrame) -> DataFrame:
    cells = checkpoint(_cells(operators))
    widths = {
        name: greatest(F.max(length(name)), lit(len(header)))
        for name, header in _COLUMN_HEADERS.items()
    }
    widths["actual"] = when(count("actual") > 0, widths["actual"])
    plan_widths = cells.groupBy(*PLAN_KEY).agg(
        struct(*(width.alias(name) for name, width in widths.items())).alias("widths")
    )
    headers = plan_widths.withColumns(
        {name: lit(header) for name, header in _COLUMN_HEADERS.items()}
    )

    def pad_cell(name: str) -> Column:
        pad = rpad if name == "operation" else lpad
        return pad(or_empty(name), col("widths")[name], " ")

    # Header rows have a null position, so they sort first. Columns with a null width are omitted.
    return (
        lookup_join(cells, plan_widths, PLAN_KEY)
        .unionByName(headers, allowMissingColumns=True)
        .select(
            *OPERATOR_KEY,
            lit("operators").alias("section"),
            "position",
            concat_ws(" | ", *map(pad_cell, _COLUMN_HEADERS)).alias("line"),
        )
    )


def _cells(operators: DataFrame) -> DataFrame:
    """Return the cell values of the operator table, one row per path."""
    labels_and_costs = operators.select(
        *OPERATOR_KEY, operator_labels().alias("labels"), "total_cost"
    )
    operator_details = lookup_join(
        labels_and_costs, compare_cardinalities(operators), OPERATOR_KEY, "left"
    )
    operation = concat_ws(
        " ",
        coalesce("operator_type", lit("?")),
        concat(lit("("), "labels", lit(")")),
        "object_names",
        when(col("is_cycle"), "(cycle)"),
    )
    return lookup_join(
        traverse_plans(operators), operator_details, OPERATOR_KEY, "left"
    ).select(
        *OPERATOR_KEY,
        split("path", "/").cast("array<int>").alias("position"),
        col("operator_id").cast("string").alias("id"),
        pad_left(operation, length(operation) + col("depth")).alias("operation"),
        col("rows_text").alias("estimated"),
        col("actual_text").alias("actual"),
        col("total_cost").try_cast("bigint").cast("string").alias("cost"),
    )


def _render_predicate_section(operators: DataFrame) -> DataFrame:
    fallback_line = concat_ws(
        " ", "operator_id", lit("-"), "how_applied", "predicate_text"
    )
    line = coalesce("line", concat(lit(" "), fallback_line))
    lines = when(col("line_no") == 1, array(lit(""), lit("Predicates"), line))
    return (
        format_predicate_lines(operators)
        .withColumn("lines", lines.otherwise(array(line)))
        .select(
            *OPERATOR_KEY, "line_no", size("lines").alias("size"), posexplode("lines")
        )
        .select(
            *PLAN_KEY,
            when(col("pos") == col("size") - 1, col("operator_id")).alias(
                "operator_id"
            ),
            lit("predicates").alias("section"),
            array("line_no", "pos").alias("position"),
            col("col").alias("line"),
        )
    )
