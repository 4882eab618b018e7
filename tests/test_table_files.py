"""Tests for exporting tables to delimited files and loading them back."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from fleetscope.loading import queries
from fleetscope.loading.files import ExportMetadata, export_table, load_files
from fleetscope.sources.delimited import Dialect
from tests.support import collect_row_counts


def format_field(value):
    if value is None or isinstance(value, int):
        return "" if value is None else str(value)
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d-%H.%M.%S.%f")
    text = value.hex().upper() if isinstance(value, bytes) else value
    return '"' + text.replace('"', '""') + '"'


def test_export_overwrites_previous_export_and_round_trips(spark, store, tmp_path):
    schema = "n smallint, t string, b binary, at timestamp_ntz, d date, x double, y decimal(5,2)"
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 120)
    rows = [
        (
            -7,
            ' a,"b"\r\n\\ \x00 é\n',
            b"\x00\xff",
            dst_gap_ts,
            date(2025, 1, 2),
            0.1,
            Decimal(1),
        ),
        (0, "", b"", datetime(1999, 1, 1), None, -1e300, None),
        *[(None,) * 7] * 2,
    ]
    export_table(spark.range(5), str(tmp_path), "things")
    export_table(spark.createDataFrame(rows, schema), str(tmp_path), "things")
    export = ExportMetadata.current(spark, str(tmp_path), "things")
    assert (export.rows, export.schema) == (4, StructType.fromDDL(schema))
    output_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("part*.gz")
    )
    assert b'0,"","","1999-01-01-00.00.00.000000",,' in output_bytes
    loaded_df = load_files(store, "things", export.files, export.schema, "replace")
    assert collect_row_counts(loaded_df) == Counter(rows)
    with pytest.raises(TypeError, match="nested"):
        export_table(spark.sql("SELECT array(1) AS list"), str(tmp_path), "things")


def test_malformed_records_are_quarantined_and_counted(spark, store, tmp_path):
    # All records except the first and last are intentionally malformed.
    malformed_records = [
        "x;a;",
        "1;a",
        "1;a;;",
        "3000000000;;",
        "1;'a'b;",
        "1;;ABC",
        "1;;GG",
        "",
    ]
    (tmp_path / "rows").write_text(
        "\n".join(["1;'it''s;\nlong';0aFF", *malformed_records, "'2';bare;"])
    )
    schema = StructType.fromDDL("id int, name string, raw binary")
    dialect = Dialect(";", "'")
    for mode, expected_count in (("append", 1), ("replace", 1), ("append", 2)):
        loaded_df = load_files(store, "rows", str(tmp_path), schema, mode, dialect)
        assert collect_row_counts(loaded_df) == {
            (1, "it's;\nlong", b"\x0a\xff"): expected_count,
            (2, "bare", None): expected_count,
        }

    def read_table(name):
        return spark.table(store.qualified(name))

    assert collect_row_counts(read_table("rows_exceptions"), "record_text") == {
        (text,): 2 for text in malformed_records
    }
    assert min(collect_row_counts(read_table("rows_exceptions"), "file_offset")) == (
        21,
    )
    counts = collect_row_counts(
        read_table("load_log"), "records_read", "records_loaded", "records_rejected"
    )
    assert counts == {(10, 2, 8): 3}
    assert set(
        collect_row_counts(
            read_table("rows_statistics"), "column_name", "card", "colcard", "numnulls"
        )
    ) == {
        ("id", 4, 2, 0),
        ("name", 4, 2, 0),
        ("raw", 4, 1, 2),
    }


def test_supports_column_names_with_dots_spaces_and_backticks(spark, store, tmp_path):
    source_df = spark.sql(
        "SELECT 1L AS `order.id`, 'x' AS `sold to`, X'0A' AS `raw``.bytes`"
    )
    export = export_table(source_df, str(tmp_path), "orders")
    loaded_df = load_files(store, "orders", export.files, export.schema, "replace")
    assert (loaded_df.dtypes, loaded_df.collect()) == (
        source_df.dtypes,
        source_df.collect(),
    )
