"""Tests for grant, diagnostic dump, trend and star schema reports, using hand-calculated values."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from fleetscope.catalog import grants
from fleetscope.diagnostics import backups, latches, threads
from fleetscope.history import reports
from fleetscope.history.tables import History
from fleetscope.operators import graphs
from fleetscope.profiling.star import Dimension, star_statistics
from fleetscope.sources.inputs import Selection
from fleetscope.trends import daily, forecast
from tests.support import (
    time_at,
    track_checkpoint_sizes,
    make_input_df,
    collect_row_counts,
)

DAY = time_at().date()
NEXT_DAY = time_at(days=1).date()


def make_grants_df(spark, lines):
    """Build a grants DataFrame from whitespace-delimited lines.

    Fields are host, grantee type, grantee, kind, name and, optionally, object and grantable.
    """
    columns = "hostname grantee_type grantee grant_kind granted_name object_name grantable".split()
    return make_input_df(
        spark, "auth_grants", [dict(zip(columns, line.split())) for line in lines]
    )


def make_dumps_df(spark, *dumps):
    rows = [
        {
            "hostname": "h",
            "ts": time_at(minutes),
            "kind": kind,
            "body": "\n".join(lines),
        }
        for minutes, kind, *lines in dumps
    ]
    return make_input_df(spark, "diag_dumps", rows)


def make_polls_df(spark, table, rows):
    return make_input_df(
        spark, table, [{"hostname": "h", "member": 0, **row} for row in rows]
    )


def test_resolves_direct_group_public_and_role_grants(spark):
    grants_df = make_grants_df(
        spark,
        [
            "h U ann GROUP staff",
            "h U bob AUTHORITY LOAD",
            "h P PUBLIC AUTHORITY CONNECT",
            "h G staff ROLE clerk",
            "h R clerk ROLE reader",
            "h R reader ROLE clerk",
            "h R reader AUTHORITY LOAD",
            "h R reader PRIVILEGE SELECT ORDERS Y",
            "h U ann PRIVILEGE SELECT ORDERS N",
            "h U ann PRIVILEGE SELECT ORDERS N",
            "h R bob PRIVILEGE DELETE ORDERS N",
            "other U ann ROLE reader",
        ],
    )
    assert sorted(
        collect_row_counts(
            grants.user_authorities(grants_df).drop("hostname")
        ).elements()
    ) == [
        ("ann", "CONNECT", False, False, True, False, False, False),
        ("ann", "LOAD", False, False, False, False, True, False),
        ("bob", "CONNECT", False, False, True, False, False, False),
        ("bob", "LOAD", True, False, False, False, False, False),
    ]
    expected_privilege = ("h", "ann", "SELECT", None, "ORDERS", True, True)
    assert collect_row_counts(grants.object_privileges(grants_df)) == {
        expected_privilege: 1
    }
    auth_ids_df = grants.authorization_ids(grants_df).filter(
        "hostname = 'h' AND authid IN ('ann', 'reader')"
    )
    assert set(collect_row_counts(auth_ids_df)) == {
        ("h", "ann", "U", 0, 0, 1),
        ("h", "reader", "R", 1, 1, 1),
    }


def test_long_role_chains_do_not_materialize_transitive_closure(spark, monkeypatch):
    role_ids = range(600)
    lines = [f"{host} R r{n} ROLE r{n + 1}" for host in ("a", "b") for n in role_ids]
    lines += [f"a U ann ROLE r{n}" for n in role_ids] + [
        f"a R r{n} PRIVILEGE USE T{n}" for n in role_ids
    ]
    lines += [f"b U u{n} ROLE r{n}" for n in role_ids] + ["b R r600 PRIVILEGE USE T"]
    checkpoint_sizes = track_checkpoint_sizes(monkeypatch, graphs, grants)
    privileges_df = grants.object_privileges(make_grants_df(spark, lines))
    assert collect_row_counts(privileges_df, "authid", "object_name") == Counter(
        [("ann", f"T{n}") for n in role_ids] + [(f"u{n}", "T") for n in role_ids]
    )
    assert max(checkpoint_sizes) <= len(lines)


def test_traces_latch_waits_to_applications_and_root_blockers(spark):
    dumps_df = make_dumps_df(
        spark,
        (
            0,
            "agents",
            "Address Handle",
            "0xA 70 0 1 up",
            "0xB 71 0 02 up",
            "0xC 99 0 2 up",
        ),
        (
            0,
            "latches",
            *["0x1 1 2 f.c 9 pool 1"] * 2,
            "0x2 2 3 f.c 9 log 1",
            "0x3 1 0 f.c 9 log 1",
            "0x4 8 9 f.c 9 loop 1",
            "0x5 9 8 f.c 9 loop 1",
            " 0x6 1 4 f.c 9 indented 1",
            "0x7 1 5 cut",
        ),
    )
    assert set(collect_row_counts(latches.contention(dumps_df).drop("hostname"))) == {
        ("pool", 70, 71, 2, 2),
        ("log", 71, None, 1, 1),
        ("log", 70, None, 1, 0),
        ("loop", None, None, 2, 2),
    }
    assert collect_row_counts(latches.root_blockers(dumps_df)) == {
        ("h", time_at(), 1, 70, 1, 2, 2): 1
    }


def test_top_cpu_threads_and_concurrent_statements(spark):
    dumps_df = make_dumps_df(
        spark,
        (0, "threads", "0x1 1 agent 100 10", "0x2 2 agent 500 0"),
        (1, "threads", "0x1 1 agent 130 15", "0x2 2 reused 40 2", "0x3 3 new 999 0"),
        (1, "agents", "0xA 70 0 1 up"),
        (3, "threads", "0x1 1 agent 900 15"),
        (
            0,
            "active",
            "0x1 7 0 1 1 20 1 CS",
            "0x2 8 0 1 1 3 1 CS",
            "0x3 9 0 1 1 3\t1",
            "0x4 9",
        ),
    )
    assert set(collect_row_counts(threads.top_cpu(dumps_df))) == {
        ("h", time_at(1), 1, time_at(), 2, 42, None),
        ("h", time_at(1), 2, time_at(), 1, 35, 70),
    }
    concurrent_statements = collect_row_counts(
        threads.concurrent_statements(dumps_df), "place", "statement_key", "sessions"
    )
    assert sorted(concurrent_statements) == [(1, "3,1", 2), (2, ",", 1), (3, "20,1", 1)]


def test_backup_worker_statistics_show_reader_skew(spark):
    log_lines = [
        "009 1.00 1.00 0.00 0.00 1 1",
        "BM#  Total  I/O    Compr  MsgQ  WaitQ  Buffers  kBytes  Compr",
        "000  90.00  60.00  25.00  4.00  1.00   40       2000    900   0",
        "001  90.00  20.00  9.00   1.00  60.00  20       1000    400   0",
        "TOT  180.00 80.00  34.00  5.00  61.00  60       3000    1300  0",
        "MC#  Total  I/O    MsgQ   WaitQ Buffers kBytes",
        "000  0.00   0.00   0.00   0.00  61      1300",
    ]
    workers_df = backups.worker_statistics(
        make_dumps_df(spark, (0, "backup", *log_lines))
    )
    metrics = collect_row_counts(
        workers_df, "worker_role", "worker_no", "compr_s", "idle_pct", "kbytes_pct"
    )
    assert set(metrics) == {
        ("reader", 0, 25, Decimal("1.11"), Decimal("66.66")),
        ("reader", 1, 9, Decimal("66.66"), Decimal("33.33")),
        ("writer", 0, None, None, 100),
    }


def test_daily_hit_ratio_handles_counter_reset(spark):
    def make_sample(ts, logical_reads, physical_reads):
        page_types = ("index", "temp_data", "temp_index")
        pool = {
            f"pool_{page_type}_{read_type}_reads": 0
            for page_type in page_types
            for read_type in "lp"
        }
        pool |= {
            "bp_name": "P",
            "pool_data_l_reads": logical_reads,
            "pool_data_p_reads": physical_reads,
        }
        return {"ts": ts, "bufferpools": [pool]}

    rows = [
        make_sample(time_at(), 1000, 900),
        make_sample(time_at(15), 1200, 950),
        make_sample(time_at(30), 100, 50),
    ]
    samples_df = make_polls_df(
        spark, "db_samples", [*rows, *rows, make_sample(time_at(days=1), 100, 50)]
    )
    assert set(collect_row_counts(daily.bufferpool_hit_ratio(samples_df))) == {
        ("h", "P", DAY, 300, 100, Decimal("66.66")),
        ("h", "P", NEXT_DAY, 0, 0, None),
    }


def test_top_statements_sum_daily_deltas_across_hosts(spark):
    columns = (
        "hostname",
        "ts",
        "stmtid",
        "total_cpu_time",
        "num_executions",
        "stmt_text",
    )
    rows = [
        ("a", time_at(), 1, 60, 2, "y"),
        ("b", time_at(), 1, 50, 1, "x"),
        ("a", time_at(), 2, 100, 9, "z"),
    ]
    rows.append(("a", time_at(days=1), 1, 65, 3, "y"))
    samples = [dict(zip(columns, row), executable_id=bytes([row[2]])) for row in rows]
    assert set(
        collect_row_counts(
            daily.fleet_top_statements(make_polls_df(spark, "stmt_samples", samples))
        )
    ) == {
        (DAY, 1, 1, 110, 3, 2, "x"),
        (DAY, 2, 2, 100, 9, 1, "z"),
        (NEXT_DAY, 1, 1, 5, 1, 1, "y"),
    }


def test_replication_lag_counts_every_standby(spark):
    lagging_standby = {
        "hadr_log_gap": 30,
        "primary_log_time": time_at(2),
        "standby_replay_log_time": time_at(),
    }
    standbys = [
        lagging_standby,
        lagging_standby,
        {"hadr_log_gap": 0, "hadr_connect_status": "CONGESTED"},
        {},
    ]
    duplicate_samples_df = make_polls_df(
        spark, "db_samples", [{"ts": time_at(), "standbys": standbys}] * 2
    )
    lag_df = daily.replication_lag(duplicate_samples_df)
    assert collect_row_counts(lag_df) == {("h", DAY, 4, 1, 30, 20.0, 120_000_000): 1}


def test_tablespace_forecast_uses_least_squares_fit(spark):
    def make_sample(days, used_pages):
        tablespace = {
            "tbsp_name": "T",
            "tbsp_used_pages": used_pages,
            "tbsp_free_pages": 1000 - used_pages,
        }
        return {"ts": time_at(days=days), "tablespaces": [tablespace]}

    samples_df = make_polls_df(
        spark,
        "db_samples",
        [make_sample(0, 100), make_sample(1, 130), make_sample(2, 130)],
    )
    [row] = forecast.forecast_tablespace_growth(samples_df).collect()
    # The fitted line passes through (1, 120) with a slope of 15 pages/day; day 32 is 31 days later.
    assert row[3:6] == (3, time_at(days=2), 870)
    assert row[6:] == pytest.approx((15, 120 + 31 * 15, 870 / 15))


def test_star_statistics_weight_dimension_values_by_fact_count(spark):
    fact_df = spark.createDataFrame([(1,), (1,), (1,), (2,), (3,), (404,)], "thing int")
    dimension_df = spark.createDataFrame(
        [(1, 10), (2, 9), (3, None), (4, 1)], "id int, size int"
    )
    statistics_df = star_statistics(
        fact_df, [Dimension(dimension_df, "id", "thing")], ["size"], []
    )
    assert collect_row_counts(statistics_df.drop("subject")) == Counter(
        [("card", 0, None, 5), ("numnulls", 0, None, 1), ("colcard", 0, None, 2)]
        + [("frequent", 1, "10", 3), ("frequent", 2, "9", 1)]
        + [("quantile", n, "9", 1) for n in range(1, 6)]
        + [("quantile", n, "10", 4) for n in range(6, 21)]
    )


def test_history_reports_compute_per_host_deltas_from_baseline_before_range(
    spark, store
):
    selected_host = "a-long-host-name-1"
    other_host = "a-long-host-name-2"
    read_counts = [
        (selected_host, 0, 10),
        (other_host, 0, 500),
        (selected_host, 3, 25),
        (selected_host, 3.5, 4),
        (other_host, 3, 501),
    ]
    rows = [
        {
            "hostname": host,
            "ts": time_at(days=days),
            "tabschema": "APP",
            "tabname": "T",
            "rows_read": n,
        }
        for host, days, n in read_counts
    ]
    history = History(store, ["tables"])
    for batch in (rows[2:], rows):
        history.collect({"table_samples": make_polls_df(spark, "table_samples", batch)})
    report_df = reports.table_activity(
        history, Selection([selected_host], since=time_at(days=3))
    )
    metrics = collect_row_counts(
        report_df, "hostname", "dt", "intervals", "decreases", "rows_read"
    )
    assert metrics == {(selected_host, time_at(days=3).date(), 2, 1, 15 + 4): 1}
