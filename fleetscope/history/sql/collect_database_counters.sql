SELECT
    num_log_buffer_full, log_buffer_wait_time, lock_escals, lock_timeouts, lock_wait_time,
    lock_waits, deadlocks, db_conn_time, last_backup, connections_top, appls_cur_cons,
    appls_executing, agents_top, num_coord_agents, coord_agents_top, num_locks_held,
    num_locks_waiting, active_sorts, active_hash_joins, agent_wait_time, agent_waits_total,
    sort_overflows, total_compile_time, total_compile_proc_time, total_compilations,
    total_implicit_compile_time, total_implicit_compile_proc_time, total_implicit_compilations,
    total_section_time, total_section_proc_time, total_act_time, total_act_wait_time,
    total_commit_time, total_commit_proc_time, total_app_commits, total_rollback_time,
    total_rollback_proc_time, total_app_rollbacks, total_extended_latch_wait_time,
    total_extended_latch_waits, prefetch_wait_time, prefetch_waits, total_connect_authentications,
    hash_join_overflows, hash_join_small_overflows, select_sql_stmts, uid_sql_stmts,
    ddl_sql_stmts, num_pooled_agents, sort_heap_allocated, sort_shrheap_top,
    sort_shrheap_allocated, sort_heap_top, total_indexes_built,
    100 * (1 - pkg_cache_inserts // nullif(pkg_cache_lookups, 0)) AS pkg_cache_hitratio,
    (
        (10000 * (pkg_cache_lookups::HUGEINT - pkg_cache_inserts) // nullif(pkg_cache_lookups, 0))
        * 0.01
    )::DECIMAL(31, 2) AS pkg_cache_hit_pct,
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM (SELECT DISTINCT * FROM db_samples)
