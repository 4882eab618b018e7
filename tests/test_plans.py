"""Tests for deep query plan traversal and text report rendering."""

from __future__ import annotations

from fleetscope.plans import queries, report, tree
from tests.support import (
    time_at,
    track_checkpoint_sizes,
    make_input_df,
    collect_row_counts,
)

PLAN_KEY = {"hostname": "h", "explain_requester": "ANN", "explain_time": time_at()}


def make_operator_row(operator_id, operator_type, *streams, **overrides):
    stream_records = [
        (
            {"source_id": -1, "object_name": source, "stream_count": row_count}
            if isinstance(source, str)
            else {"source_id": source, "stream_count": row_count}
        )
        for source, row_count in streams
    ]
    operator_fields = {
        "operator_id": operator_id,
        "operator_type": operator_type,
        "streams": stream_records,
    }
    return {**PLAN_KEY, **operator_fields, **overrides}


def test_traversal_stops_at_max_depth(spark):
    chain_df = make_input_df(
        spark,
        "plan_operators",
        [make_operator_row(n, "X", (n + 1, 1)) for n in range(1, 140)],
    )
    assert sorted(
        collect_row_counts(tree.traverse_plans(chain_df), "depth").elements()
    ) == [(d,) for d in range(101)]
    assert sorted(collect_row_counts(tree.traverse_plans(chain_df, 2), "path")) == [
        ("001",),
        ("001/002",),
        ("001/002/003",),
    ]


def test_unreachable_shared_children_do_not_cause_row_explosion(spark, monkeypatch):
    chain = [make_operator_row(n, "X", (n + 1, 1)) for n in range(1, 20)]
    unreachable_dag = [
        make_operator_row(n, "X", (n // 2 * 2 + 2, 1), (n // 2 * 2 + 3, 1))
        for n in range(100, 140)
    ]
    checkpoint_sizes = track_checkpoint_sizes(monkeypatch, tree)
    traversal_df = tree.traverse_plans(
        make_input_df(spark, "plan_operators", chain + unreachable_dag)
    )
    assert collect_row_counts(traversal_df, "operator_id", "depth") == {
        (depth + 1, depth): 1 for depth in range(20)
    }
    assert max(checkpoint_sizes) < 5 * (len(chain) + 2 * len(unreachable_dag))


def test_plan_renders_as_aligned_table_with_predicates(spark):
    operators = [
        make_operator_row(1, "RETURN", (2, 10), total_cost=120.9),
        make_operator_row(
            2,
            "SORT  ",
            (10, 50),
            (2, 50),
            arguments=[{"argument_type": "TRUNCSRT", "argument_value": "TRUE"}],
        ),
        make_operator_row(
            10,
            "IXSCAN",
            ("ORDERS_IX", 1000),
            total_cost=7.0,
            actuals=[{"actual_type": "CARDINALITY", "actual_value": 400.0}],
            predicates=[
                {"how_applied": "SARG", "predicate_text": "B > 1"},
                {"how_applied": "START", "predicate_text": "A = ?"},
            ],
        ),
        make_operator_row(1, "RETURN", explain_time=time_at(-1)),
    ]
    plans_df = make_input_df(spark, "plan_operators", operators)
    lines = sorted(
        collect_row_counts(
            report.render_text_report(plans_df), "explain_time", "line_no", "line"
        )
    )
    assert [line for *_, line in lines] == [
        "Id | Operation | Estimated rows | Cost",
        " 1 | RETURN    |                |     ",
        "Id | Operation              |       Estimated rows |           Actual rows | Cost",
        " 1 | RETURN                 |                      |                       |  120",
        " 2 |  SORT (TOP-N)          |   50 of 50 (100.00%) |                       |     ",
        " 2 |   SORT (TOP-N) (cycle) |   50 of 50 (100.00%) |                       |     ",
        "10 |   IXSCAN ORDERS_IX     | 50 of 1000 (  5.00%) | 400 of 1000 ( 40.00%) |    7",
        "",
        "Predicates",
        " 10 - START A = ?",
        "       SARG B > 1",
    ]
    latest_df = report.render_text_report(plans_df, latest_only=True)
    assert (
        sorted(collect_row_counts(latest_df, "explain_time", "line_no", "line"))
        == lines[2:]
    )
