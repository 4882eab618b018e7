SELECT DISTINCT
    hostname, ts, member, hex(executable_id) AS executable_hex,
    ((10000 * total_act_wait_time::HUGEINT // nullif(total_act_time, 0)) * 0.0001)::DECIMAL(31, 4)
        AS wait_fraction,
    total_act_time - total_act_wait_time AS executing_time,
    ((10000 * total_col_time::HUGEINT // nullif(total_section_time, 0)) * 0.01)::DECIMAL(31, 2)
        AS columnar_pct,
    total_act_wait_time, lock_wait_time, log_buffer_wait_time, log_disk_wait_time, prep_time,
    total_cpu_time, pool_read_time, pool_write_time, direct_read_time, direct_write_time,
    total_section_sort_time, total_section_sort_proc_time, wlm_queue_time_total,
    total_routine_time, total_section_time, total_col_time
FROM stmt_samples
