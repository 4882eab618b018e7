"""Tests for column pruning, predicate pushdown and shuffle counts in report query plans."""

from __future__ import annotations

import re

import pytest

from fleetscope.registry import QUERIES
from tests.support import data_dir, get_final_plan, settings


@pytest.fixture
def plan_of(spark):
    def get_plan(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return get_final_plan(QUERIES[name](spark, data_dir("sf0.001")))

    return get_plan


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("backup_worker_statistics", 1, 0),
        ("table_row_size", 1, 0),
        ("plan_annotations", 1, 0),
        ("statement_overview", 1, 1),
        ("column_frequent_values", 1, 2),
        ("approximate_cardinalities", 1, 2),
        ("table_interval_deltas", 1, 3),
        ("statement_efficiency_rankings", 1, 4),
        ("resource_consumers", 1, 4),
        ("column_basic_statistics", 1, 5),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles


def test_predicate_pushdown_and_column_pruning(plan_of):
    overview_plan = plan_of("statement_overview")
    assert "EqualTo(section_type,D)" in overview_plan and "details" not in overview_plan
    log_plan = plan_of("transaction_log_health")
    assert "log_write_time" in log_plan and "log_hadr_wait_time" not in log_plan
    search_plan = plan_of("catalog_search")
    assert "colname" in search_plan and "typename" not in search_plan
