"""Declared schemas and keys of the input tables.

Timestamps have no time zone. Durations are in milliseconds, ``*_cpu_time`` in microseconds.
Rows of a table with the same key are exact duplicates caused by redelivery.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def fields(data_type: DataType, names: str) -> list[StructField]:
    """Return a field of ``data_type`` for each of the whitespace-separated ``names``."""
    return [StructField(name, data_type) for name in names.split()]


bigints = partial(fields, LongType())
binaries = partial(fields, BinaryType())
booleans = partial(fields, BooleanType())
dates = partial(fields, DateType())
doubles = partial(fields, DoubleType())
ints = partial(fields, IntegerType())
smallints = partial(fields, ShortType())
strings = partial(fields, StringType())
timestamps = partial(fields, TimestampNTZType())


def decimals(names: str, scale: int = 2) -> list[StructField]:
    """Return fields of the decimal type used for exact ratios."""
    return fields(DecimalType(31, scale), names)


def build_schema(*groups: list[StructField] | StructType) -> StructType:
    """Return a schema with the fields of all ``groups``, in order."""
    return StructType([field for group in groups for field in group])


def struct_array(
    name: str, *groups: list[StructField] | StructType
) -> list[StructField]:
    """Return a single array-of-structs field."""
    return fields(ArrayType(build_schema(*groups)), name)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


POLL_KEY = ("hostname", "ts")
MEMBER = ("hostname", "member")
DB_SAMPLE_KEY = (*POLL_KEY, "member")
TABLE_PARTITION_KEY = ("tabschema", "tabname", "data_partition_id")
TABLE_OBJECT_KEY = (*MEMBER, *TABLE_PARTITION_KEY)
TABLE_SAMPLE_KEY = (*DB_SAMPLE_KEY, *TABLE_PARTITION_KEY)
CACHE_ENTRY_KEY = (*MEMBER, "executable_id")
STMT_SAMPLE_KEY = (*DB_SAMPLE_KEY, "executable_id")
CAPTURED_EVENT_KEY = ("hostname", "event_id", "event_timestamp")
EXECUTION_KEY = ("hostname", "appl_id", "uow_id", "activity_id")
PLAN_KEY = ("hostname", "explain_requester", "explain_time")
CATALOG_TABLE_KEY = ("hostname", "tabschema", "tabname")
INSTANCE_KEY = ("server_name", "instance_name")
RUN_KEY = (*INSTANCE_KEY, "audit_runtime")
AUDIT_RECORD_KEY = (*RUN_KEY, "file_name", "file_offset")

_COMMON_SAMPLE_FIELDS = build_schema(
    strings("hostname"),
    timestamps("ts"),
    smallints("member"),
    timestamps("received_at"),
)
_SORT_COUNTERS = bigints(
    """total_sorts sort_overflows total_section_sorts total_section_sort_time
    total_section_sort_proc_time total_hash_joins"""
)
_SORT_GAUGES = bigints(
    """sort_heap_allocated sort_heap_top sort_shrheap_allocated sort_shrheap_top active_sorts
    active_sorts_top sort_consumer_heap_top sort_consumer_shrheap_top"""
)

BUFFERPOOL = build_schema(
    strings("bp_name"),
    bigints("""bp_cur_buffsz pool_data_l_reads pool_index_l_reads pool_temp_data_l_reads
        pool_temp_index_l_reads pool_data_p_reads pool_index_p_reads pool_temp_data_p_reads
        pool_temp_index_p_reads pool_async_data_reads pool_async_index_reads pages_from_block_ios
        block_ios pages_from_vectored_ios vectored_ios pool_lsn_gap_clns pool_drty_pg_steal_clns
        pool_drty_pg_thrsh_clns"""),
)
_POOL_PAGE_CLASSES = ("data", "temp_data", "index", "temp_index")
POOL_LOGICAL_READS = tuple(
    f"pool_{page_class}_l_reads" for page_class in _POOL_PAGE_CLASSES
)
POOL_PHYSICAL_READS = tuple(
    f"pool_{page_class}_p_reads" for page_class in _POOL_PAGE_CLASSES
)

TXLOG_READS_AND_WAITS = bigints(
    """cur_commit_total_log_reads cur_commit_disk_log_reads cur_commit_log_buff_log_reads
    log_hadr_waits_total log_hadr_wait_time"""
)
STANDBY = build_schema(
    bigints(
        """log_hadr_waits_total log_hadr_wait_time heartbeat_expected heartbeat_missed
        primary_log_pos standby_log_pos hadr_log_gap log_hadr_wait_cur"""
    ),
    timestamps("primary_log_time standby_replay_log_time"),
    strings("hadr_connect_status"),
    timestamps("hadr_connect_status_time"),
)
TABLESPACE = build_schema(
    strings("tbsp_name"),
    bigints(
        """tbsp_cur_pool_id tbsp_used_pages tbsp_free_pages tbsp_usable_pages tbsp_total_pages
        tbsp_page_top tbsp_max_page_top"""
    ),
    timestamps("tbsp_last_resize_time"),
)
WAITING_LOCK = build_schema(
    timestamps("lock_wait_start_time"),
    strings(
        """lock_name lock_object_type lock_mode lock_current_mode lock_mode_requested lock_status
        lock_escalation"""
    ),
)
ACTIVITY_METRICS = build_schema(
    bigints(
        """total_act_time total_act_wait_time pool_read_time pool_write_time direct_read_time
        direct_write_time lock_wait_time rows_read rows_returned rows_inserted rows_updated
        rows_deleted"""
    ),
    _SORT_COUNTERS,
    _SORT_GAUGES,
    bigints("active_sort_consumers active_sort_consumers_top"),
)

DB_SAMPLES = build_schema(
    _COMMON_SAMPLE_FIELDS,
    strings("workload"),
    bigints("pckcachesz"),
    timestamps("db_conn_time last_backup"),
    bigints(
        """total_app_commits total_app_rollbacks activities_completed select_sql_stmts
        uid_sql_stmts ddl_sql_stmts rows_returned rows_read total_request_time
        client_idle_wait_time total_wait_time total_act_time total_act_wait_time pool_read_time
        log_disk_wait_time lock_wait_time log_buffer_wait_time num_log_buffer_full lock_waits
        lock_escals lock_timeouts deadlocks agent_wait_time agent_waits_total prefetch_wait_time
        prefetch_waits total_extended_latch_wait_time total_extended_latch_waits
        total_compile_time total_compile_proc_time total_compilations total_implicit_compile_time
        total_implicit_compile_proc_time total_implicit_compilations total_section_time
        total_section_proc_time total_commit_time total_commit_proc_time total_rollback_time
        total_rollback_proc_time total_connect_authentications total_indexes_built
        pkg_cache_lookups pkg_cache_inserts pool_data_p_reads pool_index_p_reads pool_col_p_reads
        pool_async_data_reads pool_async_index_reads pool_async_col_reads"""
    ),
    _SORT_COUNTERS,
    bigints(
        "hash_join_overflows hash_join_small_overflows total_hash_grpbys hash_grpby_overflows"
    ),
    _SORT_GAUGES,
    bigints(
        """active_sort_consumers_top appls_cur_cons connections_top appls_executing agents_top
        num_coord_agents coord_agents_top num_pooled_agents num_locks_held num_locks_waiting
        active_hash_joins"""
    ),
    fields(
        build_schema(bigints("num_log_write_io log_write_time"), TXLOG_READS_AND_WAITS),
        "txlog",
    ),
    struct_array("bufferpools", BUFFERPOOL),
    struct_array("standbys", STANDBY),
    struct_array("tablespaces", TABLESPACE),
    struct_array("waiting_locks", WAITING_LOCK),
    struct_array(
        "activities",
        bigints("application_handle"),
        strings("activity_type stmt_text"),
        ACTIVITY_METRICS,
    ),
    struct_array(
        "connections",
        bigints(
            "application_handle total_request_time client_idle_wait_time total_sorts sort_overflows"
        ),
    ),
    struct_array(
        "reorgs",
        strings("tabschema tabname"),
        ints("dbpartitionnum"),
        strings("reorg_phase"),
        ints("reorg_max_phase"),
        strings("reorg_type reorg_status reorg_completion"),
        bigints("reorg_current_counter reorg_max_counter"),
        timestamps("reorg_phase_start"),
    ),
)

TABLE_SAMPLES = build_schema(
    _COMMON_SAMPLE_FIELDS,
    strings("tabschema tabname"),
    ints("data_partition_id"),
    strings("tab_type"),
    bigints(
        """tab_file_id tbsp_id index_tbsp_id long_tbsp_id rows_read table_scans rows_inserted
        rows_updated rows_deleted stats_rows_modified overflow_accesses overflow_creates
        page_reorgs lock_waits lock_wait_time lock_wait_time_global lock_escals
        lock_escals_global"""
    ),
)

# The table counters whose growth is tracked.
TABLE_COUNTERS = (
    "table_scans",
    "rows_read",
    "rows_inserted",
    "rows_updated",
    "rows_deleted",
    "overflow_accesses",
    "overflow_creates",
    "page_reorgs",
)

STMT_SAMPLES = build_schema(
    _COMMON_SAMPLE_FIELDS,
    binaries("executable_id"),
    bigints("stmtid"),
    strings("section_type stmt_type_id stmt_text"),
    timestamps("insert_timestamp"),
    bigints(
        """prep_time query_cost_estimate num_executions num_exec_with_metrics stmt_exec_time
        total_act_time total_act_wait_time total_cpu_time total_section_time
        total_section_proc_time total_col_time total_routine_time wlm_queue_time_total
        pool_read_time pool_write_time direct_read_time direct_write_time lock_wait_time
        log_disk_wait_time log_buffer_wait_time prefetch_wait_time prefetch_waits
        log_disk_waits_total direct_reads direct_writes lock_waits lock_escals deadlocks
        lock_timeouts rows_read rows_returned rows_modified rows_inserted rows_updated
        rows_deleted pool_data_l_reads pool_data_p_reads pool_index_l_reads pool_index_p_reads
        pool_xda_l_reads pool_xda_p_reads pool_temp_data_l_reads pool_temp_data_p_reads
        pool_temp_index_l_reads pool_temp_index_p_reads pool_temp_xda_l_reads
        pool_temp_xda_p_reads pool_data_writes pool_index_writes total_sorts sort_overflows
        total_section_sorts total_section_sort_time total_section_sort_proc_time
        post_threshold_sorts post_shrthreshold_sorts total_hash_joins hash_join_overflows
        hash_join_small_overflows post_threshold_hash_joins total_hash_grpbys
        hash_grpby_overflows post_threshold_hash_grpbys total_col_vector_consumers
        post_threshold_col_vector_consumers max_coord_stmt_exec_time sort_shrheap_top
        sort_consumer_shrheap_top active_sort_consumers_top"""
    ),
    strings("max_coord_stmt_exec_time_args details"),
)

MONITOR_EVENTS = build_schema(
    bigints("record_id"),
    strings("hostname record_type"),
    timestamps("event_timestamp"),
    bigints("event_id"),
    binaries("executable_id"),
    strings("stmt_text stmt_type_id"),
    binaries("section_env"),
    bigints("stmt_exec_time max_coord_stmt_exec_time"),
    ints("stmt_value_index"),
    strings("stmt_value_data appl_id"),
    ints("uow_id activity_id"),
    timestamps("time_completed"),
    strings("appl_name"),
    binaries("section_actuals"),
    bigints(
        """act_exec_time system_cpu_time user_cpu_time pool_data_l_reads pool_data_p_reads
        pool_index_l_reads pool_index_p_reads"""
    ),
)

PLAN_OPERATORS = build_schema(
    strings("hostname explain_requester"),
    timestamps("explain_time"),
    ints("operator_id"),
    strings("operator_type"),
    doubles("total_cost"),
    struct_array(
        "streams", ints("source_id"), strings("object_name"), doubles("stream_count")
    ),
    struct_array("actuals", strings("actual_type"), doubles("actual_value")),
    struct_array("arguments", strings("argument_type argument_value")),
    struct_array("predicates", strings("how_applied predicate_text")),
)

CATALOG_TABLES = build_schema(
    strings("hostname tabschema tabname tabtype"),
    bigints("card"),
    ints("avgrowsize"),
    strings("compression"),
    ints("pctpagessaved"),
    struct_array(
        "cols",
        strings("colname typename"),
        bigints("length"),
        ints("scale"),
        strings("nullable"),
        ints("inline_length pctencoded"),
        bigints("colcard"),
        fields(
            build_schema(
                strings("sourcename metatype"), bigints("length"), ints("inline_length")
            ),
            "udt",
        ),
    ),
    struct_array(
        "indexes",
        strings("indschema indname uniquerule"),
        ints("avgleafkeysize"),
        doubles("clusterfactor"),
        struct_array(
            "keycols", strings("colname"), ints("colseq"), strings("colorder")
        ),
    ),
    struct_array(
        "sizes",
        ints("dbpartitionnum"),
        bigints(
            "data_object_p_size col_object_p_size index_object_p_size reclaimable_space"
        ),
    ),
)

AUTH_GRANTS = build_schema(
    strings(
        "hostname grantee grantee_type grant_kind granted_name object_schema object_name grantable"
    )
)

DIAG_DUMPS = build_schema(strings("hostname"), timestamps("ts"), strings("kind body"))

RUN_FIELDS = build_schema(
    strings("server_name instance_name"), timestamps("audit_runtime")
)

AUDIT_RECORDS = build_schema(
    RUN_FIELDS, strings("file_name"), bigints("file_offset"), strings("record_text")
)

AUDIT_RUNS = build_schema(
    RUN_FIELDS,
    ints("major_level"),
    strings("dbms_version"),
    struct_array("phases", strings("phase"), timestamps("completed_at")),
    binaries("auditlobs"),
)

AUDIT_CATEGORIES = build_schema(
    bigints("category_id"),
    strings("category file_name"),
    booleans("contains_lobs"),
    strings("landing_table staged_table warehouse_table"),
    struct_array("text_filters", strings("description pattern")),
    struct_array(
        "sql_filters", ints("sub_id"), booleans("active"), strings("where_clause")
    ),
    struct_array("staging", strings("suffix actor outcome subject")),
)

POLICY_SETTINGS = build_schema(
    strings(
        """auditstatus contextstatus validatestatus checkingstatus secmaintstatus objmaintstatus
        sysadminstatus executestatus errortype"""
    )
)
POLICY_OBJECT = build_schema(
    strings("objectschema objectname objecttype subobjecttype")
)

AUDIT_POLICIES = build_schema(
    bigints("auditpolicyid"),
    strings("databasename side auditpolicyname"),
    POLICY_SETTINGS,
    struct_array("objects", POLICY_OBJECT),
)

INPUT_SCHEMAS = {
    "audit_categories": AUDIT_CATEGORIES,
    "audit_policies": AUDIT_POLICIES,
    "audit_records": AUDIT_RECORDS,
    "audit_runs": AUDIT_RUNS,
    "auth_grants": AUTH_GRANTS,
    "catalog_tables": CATALOG_TABLES,
    "db_samples": DB_SAMPLES,
    "diag_dumps": DIAG_DUMPS,
    "monitor_events": MONITOR_EVENTS,
    "plan_operators": PLAN_OPERATORS,
    "stmt_samples": STMT_SAMPLES,
    "table_samples": TABLE_SAMPLES,
}
