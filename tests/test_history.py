"""Tests for the history table lifecycle (incremental loads, retention, reset) and baselines."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from fleetscope.history import queries
from fleetscope.history.tables import History
from fleetscope.sources.inputs import Selection
from fleetscope.trends.baseline import Baseline
from tests.support import time_at, make_input_df, collect_row_counts


def table_samples(spark, *rows):
    defaults = {
        "hostname": "h",
        "member": 0,
        "tabschema": "APP     ",
        "tabname": "T",
        "ts": time_at(),
    }
    return make_input_df(spark, "table_samples", [{**defaults, **row} for row in rows])


def test_empty_name_filters_select_all_tables(spark, store):
    samples = {
        "table_samples": table_samples(
            spark, {}, {"tabname": "U"}, {"tabschema": "SYS"}
        )
    }
    history = History(store, ["tables"])
    history.collect(samples, Selection(schema="", table="T"))
    assert set(collect_row_counts(history.read("tables"), "tabschema")) == {
        ("APP",),
        ("SYS",),
    }
    history.collect(samples, Selection(schema="", table=""))
    assert history.read("tables").count() == 3


@pytest.mark.parametrize("missing", ["ts", "hostname"])
def test_collect_rejects_null_timestamp_or_hostname(spark, store, missing):
    history = History(store, ["tables"])
    with pytest.raises(PySparkException, match="no ts or no hostname"):
        history.collect({"table_samples": table_samples(spark, {}, {missing: None})})
    assert history.read("tables").isEmpty()


def test_expire_retains_cutoff_day_and_reset_allows_reload(spark, store):
    samples = {
        "table_samples": table_samples(
            spark, {"ts": time_at(-1, days=-1)}, {"ts": time_at(days=-1)}
        )
    }
    history = History(store, ["tables"])
    history.collect(samples)
    for _ in range(2):
        history.expire(date(2025, 2, 10), days=32)
        assert collect_row_counts(history.read("tables"), "dt") == {
            (date(2025, 1, 9),): 1
        }
    history.reset()
    assert history.read("tables").isEmpty()
    history.collect(samples)
    assert history.read("tables").count() == 2


def test_history_rejects_unknown_family(store):
    with pytest.raises(ValueError, match="bufferpool'"):
        History(store, ["bufferpool"])


def test_baseline_can_be_overwritten_filtered_and_reset(spark, store):
    samples_df = table_samples(
        spark,
        *(
            {"ts": time_at(minute), "rows_read": reads}
            for minute, reads in [(0, 10), (1, 30), (2, 70)]
        ),
        {"ts": time_at(2), "tabname": "NEW", "rows_read": 5},
    )
    baseline = Baseline(store)

    def collect_deltas(sample_filter=Selection()):
        report_df = baseline.report(samples_df, sample_filter)
        return collect_row_counts(
            report_df, "tabname", "baseline_timestamp", "rows_read"
        )

    baseline.capture(samples_df, before=time_at(1))
    assert collect_deltas() == Counter([("T", time_at(0), 60), ("NEW", None, 5)])
    baseline.capture(samples_df, before=time_at(2))
    assert collect_deltas(Selection(schema="APP", table="T", member=0)) == {
        ("T", time_at(1), 40): 1
    }
    baseline.reset()
    assert collect_deltas(Selection(table="T")) == {("T", None, 70): 1}
