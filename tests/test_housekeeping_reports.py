"""Tests for the redundant index, idle table and poll coverage reports on hand-computed cases."""

from __future__ import annotations

from collections import Counter

from fleetscope.catalog.redundancy import redundant_indexes
from fleetscope.functions.times import MICROS_PER_MINUTE as MINUTE
from fleetscope.sources.inputs import read_input
from fleetscope.trends.silences import compute_last_use, compute_poll_coverage
from tests.support import (
    time_at,
    get_final_plan,
    make_input_df,
    collect_row_counts,
    write_parquet,
)


def index(name, unique_rule, column_spec, first_colseq=1):
    keycols = [
        {
            "colname": column[1:],
            "colseq": colseq,
            "colorder": {"+": "A", "-": "D"}.get(column[0]),
        }
        for colseq, column in enumerate(column_spec.split(), first_colseq)
    ]
    return {
        "indschema": "APP",
        "indname": name,
        "uniquerule": unique_rule,
        "keycols": keycols[::-1],
    }


def test_index_is_redundant_only_if_covered_by_retained_index(spark):
    indexes = [
        index("key", "P", "+a"),
        *[index("short", "D", "+a")] * 2,
        index("middle", "D", "+a +b"),
        index("wide", "D", "+a +b +c"),
        index("wide_twin", "D", "+a +b +c"),
        index("other_way", "D", "+a -b"),
        index("plain", "D", "+c"),
        index("unique", "U", "+c"),
        index("first_column_missing", "D", "+a", first_colseq=2),
        index("no_direction", "D", "+a ?b"),
        index("no_columns", "D", ""),
    ]
    indexes_by_table = {"T": indexes, "U": [index("alone", "D", "+a")], "V": None}
    rows = [
        {"hostname": "h", "tabschema": "APP", "tabname": name, "indexes": table_indexes}
        for name, table_indexes in indexes_by_table.items()
    ]
    redundant_df = redundant_indexes(make_input_df(spark, "catalog_tables", rows))
    assert collect_row_counts(redundant_df, "indname", "covering_indname") == Counter(
        [
            ("short", "wide"),
            ("middle", "wide"),
            ("wide_twin", "wide"),
            ("plain", "unique"),
        ]
    )


def test_redundant_indexes_are_found_without_broadcasting_the_catalog(spark, tmp_path):
    table = {"hostname": "h", "tabschema": None, "tabname": "T"}
    indexes = [
        index("short", "D", "+a"),
        index("short", "D", "+a"),
        index("wide", "D", "+a +b"),
    ]
    rows = [{**table, "indexes": [index_def]} for index_def in indexes]
    write_parquet(tmp_path / "catalog_tables.parquet", "catalog_tables", rows)
    redundant_df = redundant_indexes(read_input(spark, str(tmp_path), "catalog_tables"))
    assert collect_row_counts(redundant_df, "indname", "covering_indname") == {
        ("short", "wide"): 1
    }
    plan = get_final_plan(redundant_df)
    assert "Broadcast" not in plan
    assert plan.count("FileScan") == 1 and plan.count("- Exchange ") == 1


def test_counter_reset_alone_does_not_count_as_table_usage(spark):
    reads_by_table = {
        "restarted": [5, 9, 0, 0],
        "used_again": [5, 5, 2, 2],
        "idle": [7, 7, None, 7],
    }
    rows = [
        {"hostname": "h", "tabname": name, "ts": time_at(days=day), "rows_read": value}
        for name, values in reads_by_table.items()
        for day, value in enumerate(values)
    ]
    last_use_df = compute_last_use(make_input_df(spark, "table_samples", rows * 2))
    assert collect_row_counts(
        last_use_df, "tabname", "last_read", "idle_days"
    ) == Counter(
        [
            ("restarted", time_at(days=1), 2),
            ("used_again", time_at(days=2), 1),
            ("idle", None, 3),
        ]
    )


def test_poll_gaps_are_per_member_and_duplicates_do_not_count_as_late(spark):
    arrivals = [
        (0, 0, 1),
        (0, 0, 500),
        (0, 30, 45),
        (0, 61, 81),
        (1, 15, 15),
        (1, 61, 62),
    ]
    rows = [
        {
            "hostname": "h",
            "member": member,
            "ts": time_at(polled),
            "received_at": time_at(received),
        }
        for member, polled, received in arrivals
    ]
    assert collect_row_counts(
        compute_poll_coverage(make_input_df(spark, "db_samples", rows))
    ) == Counter([("h", time_at().date(), 5, 2, 2, 46 * MINUTE, 1, 20 * MINUTE)])
