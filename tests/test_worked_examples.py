"""Tests for metric truncation and classification boundaries, using hand-calculated values."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from fleetscope.catalog import objects, row_size
from fleetscope.health import database, sessions
from fleetscope.history.families import FAMILIES
from fleetscope.statements import cache, rankings
from tests.support import time_at, make_input_df, collect_row_counts


def make_member_samples(spark, table, rows):
    """Build a DataFrame of samples from a single poll, assigning each row a distinct member."""
    common_fields = {"hostname": "h", "ts": time_at()}
    return make_input_df(
        spark,
        table,
        [{**common_fields, "member": i, **row} for i, row in enumerate(rows)],
    )


def collect_by_member(df, *columns):
    return [row[1:] for row in sorted(df.select("member", *columns).collect())]


def test_efficiency_band_upper_bounds_are_inclusive(spark):
    read_counts = [(1000, 100), (1001, 100), (1000, 1), (1001, 1), (5, 0)]
    rows = [
        {"rows_read": rows_read, "rows_returned": rows_returned}
        for rows_read, rows_returned in read_counts
    ]
    health_df = database.read_health(make_member_samples(spark, "db_samples", rows))
    assert collect_by_member(health_df, "read_efficiency", "efficiency_band") == [
        (10, "very good"),
        (Decimal("10.01"), "potentially acceptable"),
        (1000, "poor"),
        (1001, "very bad"),
        (-1, None),
    ]


def test_wait_percentages_are_truncated_before_classification(spark):
    wait_times = (2499, 2500, 4099, 4797)
    rows = [{"total_wait_time": ms, "total_request_time": 10_000} for ms in wait_times]
    profile_df = database.wait_profile(make_member_samples(spark, "db_samples", rows))
    assert collect_by_member(profile_df, "request_wait_pct", "request_verdict") == [
        (24, "good"),
        (25, "watch"),
        (40, "watch"),
        (47, "problem"),
    ]


def test_reports_both_integer_and_precise_ratios(spark):
    zero_counters = dict.fromkeys(FAMILIES["bufferpools"].columns.names[1:], 0)
    sample = {
        "pkg_cache_inserts": 25,
        "pkg_cache_lookups": 100,
        "connections": [{"total_sorts": 4, "sort_overflows": 3}],
        "bufferpools": [
            {**zero_counters, "pool_data_l_reads": 3, "pool_temp_index_p_reads": 1},
            zero_counters,
        ],
    }
    samples_df = make_member_samples(spark, "db_samples", [sample])
    counters_df = FAMILIES["database"].rows(samples_df)
    assert collect_row_counts(
        counters_df, "pkg_cache_hitratio", "pkg_cache_hit_pct"
    ) == {(100, 75): 1}
    overflows_df = sessions.connection_overflows(samples_df)
    assert collect_row_counts(
        overflows_df, "percentage_overflows", "overflow_pct_precise"
    ) == {(0, 75): 1}
    bufferpools_df = FAMILIES["bufferpools"].rows(samples_df)
    assert collect_row_counts(bufferpools_df, "hit_ratio") == Counter(
        [(Decimal("66.66"),), (None,)]
    )


def test_reuse_histogram(spark):
    statement_counts = {1: 2061, 5: 1059, 6: 958, 201: 88, 501: 130}
    rows = [
        {"stmt_type_id": "DML, Select", "num_exec_with_metrics": executions}
        for executions in Counter(statement_counts).elements()
    ]
    histogram_df = cache.reuse_histogram(
        make_member_samples(spark, "stmt_samples", rows),
        make_member_samples(spark, "db_samples", [{"pckcachesz": 9000}]),
    )
    assert set(collect_row_counts(histogram_df, "bucket", "amount", "pct")) == {
        ("0-1", 2061, 47),
        ("2-5", 1059, 24),
        (None, 958, 22),
        ("201-500", 88, 2),
        ("over 500", 130, 3),
        ("total", 4296, None),
        ("cache size", 9000, None),
    }


def test_outlier_requires_integer_ratio_above_threshold(spark):
    common_fields = {"num_exec_with_metrics": 2, "total_act_time": 19}
    rows = [
        {**common_fields, "max_coord_stmt_exec_time": max_time}
        for max_time in (59, 60, None)
    ]
    outliers_df = rankings.execution_outliers(
        make_member_samples(spark, "stmt_samples", rows)
    )
    assert collect_row_counts(
        outliers_df, "avg_act_time", "max_coord_stmt_exec_time"
    ) == {(9, 60): 1}


def test_row_size_and_compression(spark):
    lengths_by_type = {"INTEGER": 4, "VARCHAR": 20, "DECIMAL": 9, "CLOB": 2**20}
    cols = [
        {
            "typename": name,
            "length": length,
            "nullable": "N" if name == "INTEGER" else "Y",
        }
        for name, length in lengths_by_type.items()
    ]
    catalog_df = make_input_df(
        spark,
        "catalog_tables",
        [
            {
                "tabname": mode,
                "compression": mode,
                "cols": cols,
                "pctpagessaved": pct_saved,
            }
            for mode, pct_saved in (("N", 75), ("V", 100))
        ],
    )
    sizes_df = row_size.row_sizes(catalog_df).select("tabname", "row_size")
    assert dict(sizes_df.collect()) == {"N": 204, "V": 203}
    ratios_df = objects.table_sizes(catalog_df).select("tabname", "compression_ratio")
    assert dict(ratios_df.collect()) == {"N": 4, "V": None}
