"""History jobs that load samples from a data directory into a scratch store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetscope.functions.columns import or_zero, translate_code
from fleetscope.history import reports
from fleetscope.history.tables import RETENTION_DAYS, History
from fleetscope.session import checkpoint
from fleetscope.sources.inputs import read_input
from fleetscope.sources.store import Store


def collect_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all nine metric families and return the stored row and poll counts."""
    return _collect_history(spark, data_dir).inventory().drop("latest_ts")


def collect_bufferpools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect buffer pool counters, with hit ratio, block efficiency and synchronous reads."""
    return _collect_family(spark, data_dir, "bufferpools")


def collect_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect transaction log counters, with the mean log write time."""
    return _collect_family(spark, data_dir, "txlog")


def collect_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the replication state of each standby."""
    return _collect_family(spark, data_dir, "standbys")


def collect_tablespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect tablespace page counts and high-water marks."""
    return _collect_family(spark, data_dir, "tablespaces")


def collect_table_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the row, scan, lock and overflow counters of the application's tables."""
    return _collect_family(spark, data_dir, "tables")


def collect_statement_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the executed dynamic statements and their counters."""
    return _collect_family(spark, data_dir, "statements")


def collect_lock_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the lock waits seen at each poll."""
    return _collect_family(spark, data_dir, "waiting_locks")


def collect_database_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect database-wide counters and gauges, with the statement cache hit ratio."""
    return _collect_family(spark, data_dir, "database")


def collect_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the statements running at each poll."""
    return _collect_family(spark, data_dir, "activities")


def statement_history_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the statement cache and read it through the view that omits statement text."""
    return _collect_history(spark, data_dir, "statements").without_text("statements")


def activity_history_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the running statements and read them through the view that omits their text."""
    return _collect_history(spark, data_dir, "activities").without_text("activities")


def history_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 3, 12),
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load the history and count rows per family and day before and after applying retention."""
    history = _collect_history(spark, data_dir)
    keys = ["family", "dt"]
    before_df = checkpoint(_count_rows(history, keys, "rows_before"))
    history.expire(as_of, days)
    return before_df.join(
        _count_rows(history, keys, "rows_after"), keys, "left"
    ).fillna(0)


def history_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, truncate and drop the history tables, and report their state after each step."""
    history = _collect_history(spark, data_dir)

    def get_counts_and_schemas() -> tuple[dict, dict]:
        counts = dict(_count_rows(history, ["family"], "rows").collect())
        return counts, {
            name: spark.table(t.name).dtypes for name, t in history.tables.items()
        }

    rows_before, schemas_before = get_counts_and_schemas()
    history.reset()
    rows_after, schemas_after = get_counts_and_schemas()
    history.drop()
    same_schema = {
        name: schema == schemas_after[name] for name, schema in schemas_before.items()
    }
    exists = {name: table.exists() for name, table in history.tables.items()}
    families_df = spark.tvf.explode(lit(list(history.tables))).toDF("family")
    return families_df.select(
        "family",
        or_zero(translate_code("family", rows_before))
        .cast("bigint")
        .alias("rows_before"),
        or_zero(translate_code("family", rows_after))
        .cast("bigint")
        .alias("rows_after_reset"),
        translate_code("family", same_schema).alias("schema_kept"),
        translate_code("family", exists).alias("exists_after_drop"),
    )


def history_table_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the table counters, then report each table's daily activity from the history."""
    return reports.table_activity(_collect_history(spark, data_dir, "tables"))


def history_database_health(
    spark: SparkSession, data_dir: str, short_s: int = 1800, long_s: int = 86400
) -> DataFrame:
    """Collect the database counters, then report each host's health over short and long windows."""
    return reports.database_health(
        _collect_history(spark, data_dir, "database"), [short_s, long_s]
    )


def _collect_history(spark: SparkSession, data_dir: str, *families: str) -> History:
    history = History(Store.scratch(spark, "history"), families)
    history.collect(
        {name: read_input(spark, data_dir, name) for name in history.sources}
    )
    return history


def _collect_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return _collect_history(spark, data_dir, family).read(family)


def _count_rows(history: History, by: list[str], name: str) -> DataFrame:
    return history.inventory().groupBy(*by).agg(F.sum("row_count").alias(name))
