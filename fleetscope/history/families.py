"""Schemas and derived columns for the nine metric families, one per history table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    raise_error,
    rtrim,
    struct,
    try_multiply,
    when,
)
from pyspark.sql.types import StructType

from fleetscope.functions.arithmetic import (
    percent,
    quotient,
    ratio,
    integer_percent,
    decimal_sum,
)
from fleetscope.functions.text import truncate_column
from fleetscope.functions.times import format_time_of_day, day_of
from fleetscope.sources import schemas
from fleetscope.sources.schemas import (
    bigints,
    dates,
    decimals,
    build_schema,
    strings,
    timestamps,
)
from fleetscope.sources.store import TableLayout
from fleetscope.statements.columns import executable_hex, is_dynamic

HOSTNAME_WIDTH = 12
POLL_METADATA_SCHEMA = build_schema(
    dates("dt"), strings("tm"), timestamps("ts"), strings("hostname")
)

# History tables truncate names and drop members, so distinct samples can produce identical rows.
# Each row therefore also stores the full key of its source sample and its position in that sample.
# Together with ``ts``, these form a unique key used to detect rows that were already ingested.
ORIGIN = "origin"
_SAMPLE_KEYS = {
    "db_samples": schemas.MEMBER,
    "table_samples": schemas.TABLE_OBJECT_KEY,
    "stmt_samples": schemas.CACHE_ENTRY_KEY,
}


@dataclass(frozen=True)
class MetricFamily:
    """Definition of a history table.

    Each ``source`` sample that passes the ``keep`` filter yields one row, or one row per element
    of the ``entries`` array if set. ``derive`` computes some ``columns``; the rest pass through.
    """

    name: str
    source: str
    columns: StructType
    entries: Callable[[], Column] | None = None
    keep: Callable[[], Column] | None = None
    derive: Callable[[], Mapping[str, Column]] = dict

    @property
    def schema(self) -> StructType:
        """The schema exposed to readers of the history table."""
        return build_schema(self.columns, POLL_METADATA_SCHEMA)

    @property
    def layout(self) -> TableLayout:
        """The storage layout: partitioned by date and sorted by hostname and timestamp."""
        key_schema = schemas.select_fields(
            schemas.INPUT_SCHEMAS[self.source], *_SAMPLE_KEYS[self.source]
        )
        origin_schema = schemas.fields(
            build_schema(key_schema, schemas.ints("entry")), ORIGIN
        )
        return TableLayout(
            build_schema(self.schema, origin_schema),
            partition_by=["dt"],
            sort_by=["hostname", "ts"],
        )

    def rows(self, samples: DataFrame) -> DataFrame:
        """Transform samples into deduplicated rows; fail on a null ``ts`` or ``hostname``."""
        key_cols = _SAMPLE_KEYS[self.source]
        if self.keep:
            samples = samples.filter(self.keep())
        if self.entries:
            exploded = samples.select(
                *key_cols, "ts", posexplode(self.entries()).alias("entry", "item")
            )
            samples = exploded.select(*key_cols, "ts", "entry", "item.*")
        else:
            samples = samples.withColumn("entry", lit(0))
        has_poll_key = col("ts").isNotNull() & col("hostname").isNotNull()
        missing_key_error = raise_error(
            f"a sample for the {self.name} history has no ts or no hostname"
        )
        derived_cols = {
            **self.derive(),
            "dt": when(has_poll_key, day_of("ts")).otherwise(missing_key_error),
            "tm": format_time_of_day("ts"),
            "hostname": truncate_column("hostname", HOSTNAME_WIDTH),
            ORIGIN: struct(*key_cols, "entry"),
        }
        output_cols = [
            derived_cols.get(name, col(name)).alias(name)
            for name in self.layout.schema.names
        ]
        return samples.select(*output_cols).distinct()


def _derive_bufferpool_metrics() -> dict[str, Column]:
    logical_reads = decimal_sum(*schemas.POOL_LOGICAL_READS)
    physical_reads = decimal_sum(*schemas.POOL_PHYSICAL_READS)
    async_reads = decimal_sum("pool_async_data_reads", "pool_async_index_reads")
    async_read_pct = integer_percent(
        async_reads, decimal_sum("pool_data_p_reads", "pool_index_p_reads") + 1
    )
    return {
        "bp_name": truncate_column("bp_name", 20),
        "block_efficiency": quotient(
            "pages_from_block_ios", decimal_sum("block_ios") + 1
        ),
        "hit_ratio": percent(logical_reads - physical_reads, logical_reads),
        "sync_read_perc": (100 - async_read_pct).cast("decimal(31,2)"),
    }


def _derive_txlog_metrics() -> dict[str, Column]:
    return {
        "avg_log_write_time": quotient(
            "log_write_time", decimal_sum("num_log_write_io") + 1
        )
    }


def _derive_statement_metrics() -> dict[str, Column]:
    return {
        "avg_cpu_time": quotient("total_cpu_time", "num_exec_with_metrics"),
        "stmt_text": truncate_column("stmt_text", 2000),
        "executable_hex": executable_hex(),
    }


def _derive_database_metrics() -> dict[str, Column]:
    """Derive package cache hit percentages: integer (a multiple of 100) and precise decimal."""
    inserts = col("pkg_cache_inserts")
    lookups = col("pkg_cache_lookups")
    return {
        "pkg_cache_hitratio": try_multiply(1 - quotient(inserts, lookups), lit(100)),
        "pkg_cache_hit_pct": percent(lookups - inserts, lookups),
    }


def _derive_activity_metrics() -> dict[str, Column]:
    returned_per_read = when(
        col("rows_read") > 0, quotient("rows_returned", "rows_read")
    )
    return {
        "stmt_text": truncate_column("stmt_text", 60),
        "rows_returned_per_read": returned_per_read.otherwise(0),
        "returned_per_read_precise": ratio("rows_returned", "rows_read", 5),
    }


_TABLE_COLUMNS = build_schema(
    strings("tabschema tabname"),
    bigints(
        """rows_read rows_inserted rows_updated rows_deleted table_scans lock_wait_time
        lock_wait_time_global lock_waits lock_escals lock_escals_global stats_rows_modified
        overflow_accesses overflow_creates"""
    ),
)

_STATEMENT_COLUMNS = build_schema(
    schemas.smallints("member"),
    strings("section_type"),
    bigints("avg_cpu_time"),
    strings("stmt_text executable_hex"),
    timestamps("insert_timestamp"),
    bigints(
        """num_executions prep_time stmt_exec_time query_cost_estimate stmtid total_act_wait_time
        total_cpu_time pool_read_time pool_write_time direct_read_time direct_write_time
        lock_wait_time total_section_sort_time total_section_sort_proc_time total_section_sorts
        lock_escals lock_waits rows_modified rows_read rows_returned direct_reads direct_writes
        pool_data_l_reads pool_index_l_reads pool_data_p_reads pool_index_p_reads
        pool_data_writes pool_index_writes total_sorts sort_overflows log_disk_wait_time
        log_disk_waits_total total_section_time total_section_proc_time prefetch_wait_time
        prefetch_waits rows_deleted rows_inserted rows_updated total_hash_joins
        hash_join_overflows hash_join_small_overflows total_hash_grpbys hash_grpby_overflows"""
    ),
)

_DATABASE_COLUMNS = build_schema(
    bigints(
        """num_log_buffer_full log_buffer_wait_time lock_escals lock_timeouts lock_wait_time
        lock_waits deadlocks"""
    ),
    timestamps("db_conn_time last_backup"),
    bigints(
        """connections_top appls_cur_cons appls_executing agents_top num_coord_agents
        coord_agents_top num_locks_held num_locks_waiting active_sorts active_hash_joins
        agent_wait_time agent_waits_total sort_overflows total_compile_time
        total_compile_proc_time total_compilations total_implicit_compile_time
        total_implicit_compile_proc_time total_implicit_compilations total_section_time
        total_section_proc_time total_act_time total_act_wait_time total_commit_time
        total_commit_proc_time total_app_commits total_rollback_time total_rollback_proc_time
        total_app_rollbacks total_extended_latch_wait_time total_extended_latch_waits
        prefetch_wait_time prefetch_waits total_connect_authentications hash_join_overflows
        hash_join_small_overflows select_sql_stmts uid_sql_stmts ddl_sql_stmts num_pooled_agents
        sort_heap_allocated sort_shrheap_top sort_shrheap_allocated sort_heap_top
        total_indexes_built pkg_cache_hitratio"""
    ),
    decimals("pkg_cache_hit_pct"),
)

_ACTIVITY_COLUMNS = build_schema(
    strings("stmt_text"),
    schemas.ACTIVITY_METRICS,
    bigints("rows_returned_per_read"),
    decimals("returned_per_read_precise", scale=5),
)

_BUFFERPOOL_COLUMNS = build_schema(
    schemas.BUFFERPOOL,
    bigints("block_efficiency"),
    decimals("hit_ratio sync_read_perc"),
)


def _build_array_family(
    name: str, columns: StructType, derive: Callable[[], Mapping] = dict
) -> MetricFamily:
    """Build a family with one row per element of the ``db_samples`` array column ``name``."""
    return MetricFamily(
        name, "db_samples", columns, entries=lambda: col(name), derive=derive
    )


FAMILIES = {
    family.name: family
    for family in (
        _build_array_family(
            "bufferpools", _BUFFERPOOL_COLUMNS, _derive_bufferpool_metrics
        ),
        _build_array_family("standbys", schemas.STANDBY),
        _build_array_family(
            "tablespaces",
            schemas.TABLESPACE,
            lambda: {"tbsp_name": truncate_column("tbsp_name", 30)},
        ),
        _build_array_family("waiting_locks", schemas.WAITING_LOCK),
        _build_array_family("activities", _ACTIVITY_COLUMNS, _derive_activity_metrics),
        MetricFamily(
            "database", "db_samples", _DATABASE_COLUMNS, derive=_derive_database_metrics
        ),
        MetricFamily(
            "txlog",
            "db_samples",
            build_schema(schemas.TXLOG_READS_AND_WAITS, bigints("avg_log_write_time")),
            entries=lambda: array("txlog"),
            keep=lambda: col("txlog").isNotNull(),
            derive=_derive_txlog_metrics,
        ),
        MetricFamily(
            "tables",
            "table_samples",
            _TABLE_COLUMNS,
            derive=lambda: {
                "tabschema": rtrim("tabschema"),
                "tabname": truncate_column("tabname", 20),
            },
        ),
        MetricFamily(
            "statements",
            "stmt_samples",
            _STATEMENT_COLUMNS,
            keep=lambda: is_dynamic() & (col("num_exec_with_metrics") != 0),
            derive=_derive_statement_metrics,
        ),
    )
}


def get_families(names: Sequence[str] = ()) -> list[MetricFamily]:
    """Return the named families, or all families if ``names`` is empty."""
    if unknown := sorted(set(names) - set(FAMILIES)):
        raise ValueError(
            f"unknown history families {unknown}; choose from {list(FAMILIES)}"
        )
    return [FAMILIES[name] for name in names or FAMILIES]
