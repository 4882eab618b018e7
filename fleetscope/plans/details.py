"""Operator-level plan details: cardinalities, labels and predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    floor,
    inline,
    length,
    lit,
    posexplode,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
)

from fleetscope.functions.arithmetic import percent
from fleetscope.functions.columns import translate_code
from fleetscope.functions.text import join_non_null, or_empty, pad_left
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.ranking import add_preceding_sum
from fleetscope.plans.tree import OPERATOR_KEY
from fleetscope.sources.schemas import PLAN_KEY

LINE_WIDTH = 100
PREDICATE_WIDTH = 80
# Index start and stop keys are applied first, then sargable predicates, then the rest.
PREDICATE_ORDER = {"START": 1, "STOP": 2, "SARG": 3}
_OPERATORS_PER_BLOCK = 4096


def estimated_outputs(operators: DataFrame) -> DataFrame:
    """Return each operator's estimated ``output_rows``, taken from its consumers' input streams."""
    return (
        operators.select(*PLAN_KEY, inline("streams"))
        .filter(col("source_id").isNotNull())
        .groupBy(*PLAN_KEY, col("source_id").alias("operator_id"))
        .agg(_round_to_bigint(F.max("stream_count")).alias("output_rows"))
    )


def actual_rows() -> Column:
    """Return an operator's actual output row count, or null if it was not measured."""
    cardinalities = F.filter(
        "actuals", lambda actual: actual.actual_type.startswith("CARDINALITY")
    )
    return _round_to_bigint(array_max(cardinalities["actual_value"])).alias(
        "actual_rows"
    )


def compare_cardinalities(operators: DataFrame) -> DataFrame:
    """Compare each operator's smallest input with its estimated and actual output row counts.

    A large gap between the estimate and the actual count indicates an optimizer misestimate.
    """
    inputs = operators.filter(size("streams") > 0).select(
        *OPERATOR_KEY,
        _round_to_bigint(array_min("streams.stream_count")).alias("input_rows"),
        actual_rows(),
        substring(join_non_null(sort_array("streams.object_name")), 1, 50).alias(
            "object_names"
        ),
    )
    is_non_expanding = col("output_rows") <= col("input_rows")
    with_selectivity = lookup_join(
        inputs, estimated_outputs(operators), OPERATOR_KEY, "left"
    ).withColumns(
        {
            "estimate_pct": when(is_non_expanding, _pct_of_input("output_rows")),
            "actual_pct": _pct_of_input("actual_rows"),
        }
    )
    actual_text = when(
        col("actual_pct").isNotNull(), _format_row_count("actual_rows", "actual_pct")
    )
    return with_selectivity.select(
        *OPERATOR_KEY,
        "input_rows",
        "output_rows",
        "actual_rows",
        "estimate_pct",
        "actual_pct",
        _format_row_count("output_rows", "estimate_pct").alias("rows_text"),
        actual_text.alias("actual_text"),
        "object_names",
    )


def annotate_operators(operators: DataFrame) -> DataFrame:
    """Return ``labels`` for each operator that has an argument type covered by a label rule."""
    argument_types = list(_label_rules(lit(None)))
    has_label_rule = exists(
        "arguments", lambda argument: rtrim(argument.argument_type).isin(argument_types)
    )
    return operators.filter(has_label_rule).select(
        *OPERATOR_KEY, operator_labels().alias("labels")
    )


def operator_labels() -> Column:
    """Return an operator's labels as one string, such as ``TOP-N UNIQUE``, or null if it has none."""

    def build_label(argument: Column) -> Column:
        argument_type = rtrim(argument.argument_type)
        label = translate_code(
            argument_type, _label_rules(rtrim(argument.argument_value))
        )
        return struct(argument_type, label.alias("label"))

    return join_non_null(sort_array(transform("arguments", build_label))["label"], " ")


def format_predicate_lines(operators: DataFrame) -> DataFrame:
    """Format each plan's predicates as aligned lines, numbered by operator and evaluation order."""

    def build_entry(predicate: Column, position: Column) -> Column:
        how_applied = trim(predicate.how_applied)
        stage = translate_code(how_applied, PREDICATE_ORDER)
        return struct(
            coalesce(stage, lit(len(PREDICATE_ORDER) + 1)).alias("stage"),
            position.alias("position"),
            how_applied.alias("how_applied"),
            substring(predicate.predicate_text, 1, PREDICATE_WIDTH).alias(
                "predicate_text"
            ),
        )

    operator_id_text = col("operator_id").cast("string")
    with_predicates = operators.filter(size("predicates") > 0).select(
        *OPERATOR_KEY, "predicates"
    )
    margins = with_predicates.groupBy(*PLAN_KEY).agg(
        (F.max(length(operator_id_text)) + 4).alias("margin")
    )
    block = floor(col("operator_id") / _OPERATORS_PER_BLOCK)
    with_offsets = add_preceding_sum(
        with_predicates, PLAN_KEY, ["operator_id"], size("predicates"), "above", block
    )

    prefix = when(col("index") == 0, concat(operator_id_text, lit(" - "))).otherwise("")
    line = concat(
        pad_left(prefix, col("margin")),
        pad_left("entry.how_applied", col("how_width")),
        lit(" "),
        "entry.predicate_text",
    )
    how_applied_lengths = transform("predicates.how_applied", lambda x: length(trim(x)))
    return (
        lookup_join(with_offsets, margins, PLAN_KEY)
        .withColumn("how_width", array_max(how_applied_lengths))
        .withColumn("entries", sort_array(transform("predicates", build_entry)))
        .select("*", posexplode("entries").alias("index", "entry"))
        .select(
            *PLAN_KEY,
            (col("above") + col("index") + 1).cast("int").alias("line_no"),
            "operator_id",
            "entry.how_applied",
            "entry.predicate_text",
            substring(line, 1, LINE_WIDTH).alias("line"),
        )
    )


def _label_rules(value: Column) -> dict[str, Column]:
    """Map each argument type to its label expression for ``value``. Default values get no label."""
    return {
        "AGGMODE": value,
        "OUTERJN": value,
        "SCANDIR": when(value != "FORWARD", value),
        "TRUNCSRT": when(value == "TRUE", "TOP-N"),
        "UNIQUE": when(value == "TRUE", "UNIQUE"),
    }


def _round_to_bigint(count: Column) -> Column:
    return F.round(count).try_cast("bigint")


def _pct_of_input(count_col: str) -> Column:
    pct = F.round(percent(count_col, "input_rows", 3), 2).cast("decimal(31,2)")
    return when(col("input_rows") > 0, pct)


def _format_row_count(count_col: str, pct_col: str) -> Column:
    pct_suffix = concat(lit(" ("), pad_left(col(pct_col).cast("string"), 6), lit("%)"))
    count_parts = [
        col(count_col).cast("string"),
        lit(" of "),
        col("input_rows").cast("string"),
    ]
    return concat(*count_parts, or_empty(pct_suffix))
