"""Tests for delimited file, sidecar file and live database sources."""

from __future__ import annotations

import bz2
import gzip
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from fleetscope.history.tables import History
from fleetscope.operators.rows import union_by_name
from fleetscope.sources.delimited import read_delimited, read_lines, write_lines
from fleetscope.sources.inputs import Selection
from fleetscope.sources.live import Fleet, LiveDatabase, poll
from fleetscope.sources.schemas import ints, build_schema, strings
from tests.support import time_at, get_final_plan, settings, collect_row_counts


def test_quoted_fields_preserve_delimiters_and_newlines(spark, tmp_path):
    (tmp_path / "rows.del").write_bytes(
        '1,"a,""b""\r\nc\\"\n2,\n3,""\n," é "\n'.encode()
    )
    df = read_delimited(
        spark, str(tmp_path), build_schema(ints("id"), strings("text"))
    ).select("row.*")
    assert collect_row_counts(df) == Counter(
        [(1, 'a,"b"\r\nc\\'), (2, None), (3, ""), (None, " é ")]
    )


def test_exported_lines_are_sorted_and_round_trip(spark, tmp_path):
    rows = [("b\t%", 1, ' "x"\t#\r '), ("a", 2, ""), ("a", 1, "z"), ("", 1, "é")]
    lines_df = spark.createDataFrame(rows, "name string, position int, line string")
    write_lines(lines_df, str(tmp_path / "out"), "name", col("line"), ["position"])
    output_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("out/part-*"))
    )
    assert output_bytes.decode() == '\té\na\tz\na\t\nb%09%25\t "x"\t#\r \n'
    assert collect_row_counts(
        read_lines(spark, str(tmp_path / "out"), "name")
    ) == collect_row_counts(lines_df, "name", "line")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_lines(lines_df, str(tmp_path / "out"), "name", col("line"), [])
    with pytest.raises(PySparkException, match="line feed"):
        write_lines(
            lines_df, str(tmp_path / "bad"), "name", concat("line", lit("\n")), []
        )


@pytest.fixture(scope="module")
def databases(spark):
    """Return two fake hosts backed by one in-memory Derby database in the Spark JVM."""
    url = "jdbc:derby:memory:monitored"
    tables = {
        "db_samples": ([(0, 40), (1, 50)], "MEMBER int, DEADLOCKS int"),
        "txlog": ([(0, 9, 2)], "MEMBER int, LOG_WRITE_TIME int, NUM_LOG_WRITE_IO int"),
        "bufferpools": (
            [(0, "P1"), (0, "P1"), (1, "P2")],
            "MEMBER int, BP_NAME string",
        ),
        "table_samples": (
            [
                (member, schema, member + 5)
                for member in range(4)
                for schema in ("APP  ", "APPS")
            ],
            "MEMBER smallint, TABSCHEMA string, ROWS_READ bigint",
        ),
    }
    for name, (rows, schema) in tables.items():
        writer = spark.createDataFrame(rows, schema).coalesce(1).write
        if name == "table_samples":
            writer = writer.option("createTableColumnTypes", "TABSCHEMA VARCHAR(8)")
        writer.jdbc(f"{url};create=true", name)
    relations = {
        name: {"name": name, "split_by": "MEMBER", "connections": 3} for name in tables
    }
    return [
        LiveDatabase.from_mapping(
            {"hostname": host, "url": url, "relations": relations}
        )
        for host in ("north", "south")
    ]


def test_poll_adds_metadata_partitions_reads_and_pushes_down_filters(spark, databases):
    unfiltered_df = databases[0].read(spark, databases[0].relations["table_samples"])
    assert (
        unfiltered_df.count() == 8
        and unfiltered_df.select(spark_partition_id()).distinct().count() == 3
    )
    sample_filter = Selection(schema="APP", member=2)
    polled_df = union_by_name(
        poll(spark, database, "table_samples", time_at(), sample_filter)
        for database in databases
    )
    assert collect_row_counts(
        polled_df, "hostname", "ts", "rows_read", "table_scans"
    ) == Counter((host, time_at(), 7, None) for host in ("north", "south"))
    assert "*EqualTo(MEMBER,2)" in get_final_plan(polled_df)


def test_collect_live_is_idempotent(store, databases):
    history = History(store, ["database", "txlog", "bufferpools"])
    for _ in range(2):
        history.collect_live(Fleet(store, databases[:1]), time_at())
    assert collect_row_counts(history.read("database"), "deadlocks") == Counter(
        [(40,), (50,)]
    )
    assert collect_row_counts(history.read("txlog"), "avg_log_write_time") == {(3,): 1}
    assert collect_row_counts(history.read("bufferpools"), "bp_name") == {
        ("P1",): 2,
        ("P2",): 1,
    }
