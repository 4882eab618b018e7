"""Tests for the XML reports, with ElementTree as a reference, and the slow statement log."""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pytest

from fleetscope.sources.inputs import Selection
from fleetscope.sources.schemas import STMT_SAMPLE_KEY
from fleetscope.statements import queries
from fleetscope.statements.capture import SlowStatementLog
from fleetscope.statements.documents import slowest_run_arguments
from fleetscope.statements.events import find_executions
from tests.support import time_at, make_input_df, collect_row_counts

METRICS = {
    "stmt_exec_time": (None, None),
    "total_act_wait_time": ("stmt_exec_time", None),
    "total_section_proc_time": ("stmt_exec_time", None),
    "pool_read_time": ("total_act_wait_time", None),
    "lock_wait_time": ("total_act_wait_time", "lock_waits"),
    "log_disk_wait_time": ("total_act_wait_time", "log_disk_waits_total"),
    "total_section_sort_proc_time": ("total_section_proc_time", "total_section_sorts"),
}


def parse_xml_root(document):
    try:
        return ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return ElementTree.Element("none")


def parse_integer(text, bits):
    is_integer = re.fullmatch("-?[0-9]+", text or "") and abs(int(text)) < 2 ** (
        bits - 1
    )
    return int(text) if is_integer else None


def test_parses_xml_prolog_namespaces_comments_and_cdata(spark):
    document = """<?xml version="1.0"?><!-- start -->
        <m:args xmlns:m="urn:example">
          <m:max_coord_stmt_exec_time_arg id="1">
            <m:stmt_value_index> 7 </m:stmt_value_index>
            <m:stmt_value_data><![CDATA[<b>]]>&#65; </m:stmt_value_data>
          </m:max_coord_stmt_exec_time_arg>
        </m:args> <!-- end -->
    """
    sample = {"section_type": "D", "max_coord_stmt_exec_time_args": document}
    arguments_df = slowest_run_arguments(make_input_df(spark, "stmt_samples", [sample]))
    assert collect_row_counts(arguments_df, "arg_index", "arg_type", "arg_data") == {
        (7, None, "<b>A "): 1
    }


@pytest.mark.parametrize(
    "lead, data, expected",
    [
        ("", "<![CDATA[</args>]]>", "</args>"),
        ("", "a<!-- </args> -->", "a"),
        ("\N{ZERO WIDTH NO-BREAK SPACE}", "a", "a"),
    ],
)
def test_parses_xml_with_bom_or_end_tags_in_cdata_and_comments(
    spark, lead, data, expected
):
    tag = "max_coord_stmt_exec_time_arg"
    document = (
        f"{lead}<args><{tag}><stmt_value_data>{data}</stmt_value_data></{tag}></args>"
    )
    sample = {"section_type": "D", "max_coord_stmt_exec_time_args": document}
    arguments_df = slowest_run_arguments(make_input_df(spark, "stmt_samples", [sample]))
    assert collect_row_counts(arguments_df, "arg_data") == {(expected,): 1}


def test_slow_log_captures_late_arguments_only_for_logged_statements(spark, store):
    def make_events_df(*rows):
        columns = ("record_id", "record_type", "event_id", "stmt_exec_time")
        common_fields = {"hostname": "h", "event_timestamp": time_at()}
        return make_input_df(
            spark,
            "monitor_events",
            [common_fields | dict(zip(columns, row)) for row in rows],
        )

    statements = [(1, "PKGCACHE", 1, 100_001), (2, "PKGCACHE", 2, 100_000)]
    arguments = [
        (3, "PKGCACHE_ARG", 1),
        (4, "PKGCACHE_ARG", 2),
        (5, "PKGCACHE_ARG", None),
    ]
    log = SlowStatementLog(store)
    for batch in (statements, arguments, statements + arguments):
        log.capture(make_events_df(*batch))
    assert collect_row_counts(log.overview(), "record_id", "argument_rows") == {
        (1, 1): 1
    }
    assert collect_row_counts(log.arguments.read(), "record_id") == {(3,): 1}


def test_find_executions_filters_by_executable_id(spark):
    activity_key = {"hostname": "h", "appl_id": "a", "uow_id": 1, "activity_id": 1}
    rows = [
        {
            **activity_key,
            "record_id": 1,
            "record_type": "ACTIVITYSTMT",
            "executable_id": b"\xab",
        },
        {
            **activity_key,
            "record_id": 2,
            "record_type": "ACTIVITYSTMT",
            "executable_id": b"\xcd",
        },
        {**activity_key, "record_id": 3, "record_type": "ACTIVITY"},
    ]
    executions_df = find_executions(
        make_input_df(spark, "monitor_events", rows), Selection(executable_ids=["ab"])
    )
    assert collect_row_counts(
        executions_df, "statement_record_id", "activity_record_id"
    ) == {(1, 3): 1}
