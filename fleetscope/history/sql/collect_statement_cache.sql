SELECT
    member, section_type, total_cpu_time // num_exec_with_metrics AS avg_cpu_time,
    left(stmt_text, 2000) AS stmt_text, hex(executable_id) AS executable_hex,
    insert_timestamp, num_executions, prep_time, stmt_exec_time, query_cost_estimate, stmtid,
    total_act_wait_time, total_cpu_time, pool_read_time, pool_write_time, direct_read_time,
    direct_write_time, lock_wait_time, total_section_sort_time, total_section_sort_proc_time,
    total_section_sorts, lock_escals, lock_waits, rows_modified, rows_read, rows_returned,
    direct_reads, direct_writes, pool_data_l_reads, pool_index_l_reads, pool_data_p_reads,
    pool_index_p_reads, pool_data_writes, pool_index_writes, total_sorts, sort_overflows,
    log_disk_wait_time, log_disk_waits_total, total_section_time, total_section_proc_time,
    prefetch_wait_time, prefetch_waits, rows_deleted, rows_inserted, rows_updated,
    total_hash_joins, hash_join_overflows, hash_join_small_overflows, total_hash_grpbys,
    hash_grpby_overflows,
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM (SELECT DISTINCT * FROM stmt_samples WHERE section_type = 'D' AND num_exec_with_metrics <> 0)
