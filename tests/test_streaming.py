"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import repeat

import pytest
from pyspark.errors import StreamingQueryException
from fleetscope.streaming.counters import TableDeltaStream
from fleetscope.streaming.feeds import FileStreamSource
from tests.support import (
    Stopped,
    time_at,
    make_input_df,
    collect_row_counts,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that streams rows to a handler in three micro-batches.

    The second batch fails after processing but before its commit, so it runs twice.
    The third batch also contains duplicates of the first batch's rows.
    """

    def run_stream(table, rows, handler):
        def process_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise Stopped

        source = FileStreamSource(
            table, str(tmp_path / "inbox"), str(tmp_path / "progress")
        )
        batch_size = len(rows) // 3
        batches = [
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :] + rows[:batch_size],
        ]
        for batch_index, batch in enumerate(batches):
            write_parquet(tmp_path / "inbox" / f"{batch_index}.parquet", table, batch)
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    source.start(spark, process_and_fail).awaitTermination()
            else:
                source.start(spark, handler).awaitTermination()

    return run_stream


def replay_samples(rows, key_columns):
    """Yield (sample, is_late, previous) for each sample, deduplicated by series and timestamp.

    ``previous`` is the last in-order sample of the same series, or an empty dict if the
    sample is late or the first of its series.
    """
    seen, latest_by_series = set(), {}
    for row in rows:
        series_key = tuple(row[column] for column in key_columns)
        if (series_key, row["ts"]) in seen:
            continue
        seen.add((series_key, row["ts"]))
        if (
            series_key in latest_by_series
            and latest_by_series[series_key]["ts"] > row["ts"]
        ):
            yield row, True, {}
        else:
            yield row, False, latest_by_series.get(series_key, {})
            latest_by_series[series_key] = row


def test_writes_state_only_for_series_in_batch(spark, store):
    stream = TableDeltaStream(store)
    stream.memory.fold_after = 2
    common_fields = {"hostname": "h", "member": 0, "tabschema": "APP"}
    for batch_id, table_names in [
        (0, "abcdef"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "ac"),
    ]:
        sample = {
            **common_fields,
            "ts": time_at(batch_id),
            "received_at": time_at(batch_id),
            "rows_read": batch_id,
        }
        batch_df = make_input_df(
            spark,
            "table_samples",
            [{**sample, "tabname": name} for name in table_names],
        )
        stream.handle(batch_df, batch_id)
        state_df = stream.memory.table.read().filter(f"batch_id = {batch_id}")
        assert collect_row_counts(state_df, "tabname") == Counter(zip(table_names))
        assert len(stream.memory.table.partitions()) <= 2
    deltas = collect_row_counts(
        stream.read().filter("previous_ts IS NOT NULL"), "tabname", "rows_read"
    )
    assert deltas == Counter([("a", 1), ("b", 2), ("a", 2), ("c", 3)])
