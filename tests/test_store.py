"""Tests for row-level changes to stored tables and recovery from interrupted writes."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, xxhash64

from fleetscope.loading.latest import LatestCounters
from fleetscope.sources.schemas import bigints, build_schema, strings
from fleetscope.sources.store import TableLayout, Table
from tests.support import Stopped, time_at, make_input_df, settings, collect_row_counts

SCHEMA = build_schema(strings("part"), bigints("id amount"))
ROWS = [
    ("a", 1, 10),
    ("a", 2, None),
    ("it's/=%", 3, 30),
    (None, 4, 40),
    (None, 5, 5),
    ("z", 6, 1),
]


def list_data_files(table):
    return {Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()}


@pytest.fixture(params=[["part"], []], ids=["partitioned", "plain"])
def table(request, spark, store):
    table = store.table("rows", TableLayout(SCHEMA, request.param))
    table.append(spark.createDataFrame(ROWS, SCHEMA))
    return table


def test_delete_keeps_rows_with_null_predicate_and_is_idempotent(table):
    assert sum(removal.rows for removal in table.delete(col("amount") > 5)) == 3
    assert table.delete(col("amount") > 5) == []
    assert collect_row_counts(table.read()) == Counter([ROWS[1], ROWS[4], ROWS[5]])
    data_files = list_data_files(table)
    table.delete(lit(True))
    assert table.read().isEmpty() and not any(path.exists() for path in data_files)


def test_delete_and_upsert_do_not_rewrite_unaffected_partitions(spark, store):
    table = store.table("rows", TableLayout(SCHEMA, ["part"]))
    table.append(spark.createDataFrame(ROWS, SCHEMA))
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name == "part=z"
    }
    store.existing_table("rows").delete(col("id") == 1)
    table.upsert(spark.createDataFrame([(None, 4, 0)], SCHEMA), ["part", "id"])
    assert unaffected_files and unaffected_files <= list_data_files(table)


def test_rewrite_preserves_sort_order_within_files(spark, store):
    table = store.table("rows", TableLayout(SCHEMA, ["part"], sort_by=["amount"]))
    column_exprs = {"part": (col("id") % 3).cast("string"), "amount": xxhash64("id")}
    table.append(spark.range(3000).withColumns(column_exprs))
    table.delete(col("id") < 2)
    assert len(list_data_files(table)) == 3
    for path in list_data_files(table):
        amounts = pq.read_table(path)["amount"].to_pylist()
        assert amounts == sorted(amounts)


def test_append_new_and_upsert_prune_partitions(spark, store):
    table = store.table("rows", TableLayout(SCHEMA, ["part"]))
    table.append(spark.createDataFrame(ROWS, SCHEMA))
    # Corrupt a file so the test fails if its partition is read.
    next(
        path for path in list_data_files(table) if path.parent.name == "part=z"
    ).write_text("unreadable")
    table.append_new(spark.createDataFrame([("a", 7, 70)], SCHEMA), ["part", "id"])
    table.upsert(spark.createDataFrame([("a", 1, 11)], SCHEMA), ["part", "id"])
    assert set(collect_row_counts(table.read().filter("part = 'a'"), "amount")) == {
        (11,),
        (None,),
        (70,),
    }


def test_append_new_and_upsert_match_null_keys(spark, table):
    key_columns = ["part", "id"]
    table.append_new(
        spark.createDataFrame([(None, 4, -1), (None, 7, 70)], SCHEMA), key_columns
    )
    table.upsert(
        spark.createDataFrame([(None, 5, None), ("new", 8, 80)], SCHEMA), key_columns
    )
    changed_rows = [(None, 5, None), (None, 7, 70), ("new", 8, 80)]
    assert collect_row_counts(table.read()) == Counter(
        [*ROWS[:4], ROWS[5], *changed_rows]
    )


def test_truncate_empties_table_and_allows_appends(spark, table):
    table.truncate()
    assert not table.holds_data()
    table.append(spark.createDataFrame(ROWS[:1], SCHEMA))
    assert collect_row_counts(table.read()) == Counter(ROWS[:1])


def test_interrupted_overwrite_recovers_without_data_loss(
    spark, store, table, monkeypatch
):
    def truncate_and_fail(self, rows, overwrite):
        partition_clause = "PARTITION (part = 'a')" if table.layout.partition_by else ""
        spark.sql(f"TRUNCATE TABLE {table.name} {partition_clause}")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_insert", truncate_and_fail)
        table.delete(col("id") == 1)
    assert ROWS[1] not in collect_row_counts(table.read())
    assert collect_row_counts(
        store.existing_table("rows").read(), *SCHEMA.names
    ) == Counter(ROWS[1:])


def test_append_does_not_commit_orphaned_task_output(spark, store):
    table = store.table("rows", TableLayout(SCHEMA))
    table.append(spark.createDataFrame(ROWS[:1], SCHEMA).coalesce(1))
    (data_file,) = list_data_files(table)
    orphaned_task_dir = (
        data_file.parent / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "part-abandoned.parquet").write_bytes(data_file.read_bytes())
    table.append(spark.createDataFrame(ROWS[1:], SCHEMA))
    assert collect_row_counts(table.read()) == Counter(ROWS)


def test_upsert_leaves_table_unchanged_when_source_evaluation_fails(spark, table):
    updates_df = spark.createDataFrame([("a", 1, 11)], SCHEMA)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(
            updates_df.withColumn("amount", expr("amount div (id - 1)")), ["part", "id"]
        )
    assert collect_row_counts(table.read()) == Counter(ROWS)
    table.upsert(updates_df, ["part", "id"])
    assert collect_row_counts(table.read()) == Counter([("a", 1, 11), *ROWS[1:]])


def test_opening_table_rejects_schema_mismatch(store, table):
    with pytest.raises(ValueError, match="amount:bigint"):
        store.table("rows", TableLayout(build_schema(strings("part"), bigints("id"))))


def test_rejects_table_not_created_by_fleetscope(spark, store):
    spark.range(3).write.saveAsTable(store.qualified("foreign"))
    with pytest.raises(ValueError, match="not created by fleetscope"):
        store.existing_table("foreign")


def test_latest_counters_upsert_is_idempotent(spark, store):
    def make_batch_df(**reads_by_table):
        common_fields = {
            "hostname": "h",
            "member": 0,
            "tabschema": "APP",
            "ts": time_at(),
            "received_at": time_at(),
        }
        rows = [
            {**common_fields, "tabname": name, "rows_read": n}
            for name, n in reads_by_table.items()
        ]
        return make_input_df(spark, "table_samples", rows)

    latest_counters = LatestCounters(store)
    latest_counters.upsert(make_batch_df(old=1, both=2), 1)
    for _ in range(2):
        latest_counters.upsert(make_batch_df(both=None, new=3), 2)
        assert collect_row_counts(
            latest_counters.changes(2), "tabname", "rows_read", "last_change"
        ) == Counter(
            [("old", 1, "kept"), ("both", None, "updated"), ("new", 3, "inserted")]
        )
