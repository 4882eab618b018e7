WITH pages AS (
    SELECT DISTINCT
        *,
        pool_data_l_reads::HUGEINT + pool_index_l_reads + pool_xda_l_reads + pool_temp_data_l_reads
            + pool_temp_index_l_reads + pool_temp_xda_l_reads AS logical,
        pool_data_p_reads::HUGEINT + pool_index_p_reads + pool_xda_p_reads + pool_temp_data_p_reads
            + pool_temp_index_p_reads + pool_temp_xda_p_reads AS physical
    FROM stmt_samples
    WHERE section_type = 'D'
)
SELECT
    hostname, ts, member, hex(executable_id) AS executable_hex, left(stmt_text, 10) AS stmt_text,
    insert_timestamp, rows_read, total_act_time, num_executions,
    rows_read // nullif(rows_returned, 0) AS read_per_returned,
    rows_returned // nullif(num_executions, 0) AS returned_per_exec,
    total_sorts // nullif(num_executions, 0) AS sorts_per_exec,
    (100 * total_act_wait_time::HUGEINT // nullif(total_act_time, 0))::BIGINT AS wait_pct,
    (100 * sort_overflows::HUGEINT // nullif(total_sorts, 0))::BIGINT AS sort_overflow_pct,
    ((100 * (logical - physical) // nullif(logical, 0)) * 0.01)::DECIMAL(31, 2)
        AS buffer_hit_fraction,
    post_threshold_sorts + post_shrthreshold_sorts AS throttled_sorts,
    ((100 * stmt_exec_time::HUGEINT // nullif(num_executions, 0)) * 0.01)::DECIMAL(31, 2)
        AS avg_exec_time,
    deadlocks, lock_timeouts
FROM pages
