SELECT DISTINCT
    hostname, ts, member,
    (100 * total_wait_time::HUGEINT // nullif(total_request_time, 0))::BIGINT AS request_wait_pct,
    (100 * total_act_wait_time::HUGEINT // nullif(total_act_time, 0))::BIGINT AS activity_wait_pct,
    CASE
        WHEN request_wait_pct < 25 THEN 'good'
        WHEN request_wait_pct <= 40 THEN 'watch'
        WHEN request_wait_pct > 40 THEN 'problem'
    END AS request_verdict,
    CASE
        WHEN activity_wait_pct < 25 THEN 'good'
        WHEN activity_wait_pct <= 40 THEN 'watch'
        WHEN activity_wait_pct > 40 THEN 'problem'
    END AS activity_verdict,
    (100 * pool_read_time::HUGEINT // nullif(total_wait_time, 0))::BIGINT AS pool_read_pct,
    (100 * log_disk_wait_time::HUGEINT // nullif(total_wait_time, 0))::BIGINT AS log_disk_pct,
    (100 * lock_wait_time::HUGEINT // nullif(total_wait_time, 0))::BIGINT AS lock_wait_pct,
    (
        100 * total_compile_proc_time::HUGEINT // nullif(total_request_time - total_wait_time, 0)
    )::BIGINT AS compile_pct
FROM db_samples
