WITH records AS (SELECT DISTINCT * FROM monitor_events)
SELECT
    hostname, hex(s.executable_id) AS executable_hex,
    row_number() OVER (
        PARTITION BY hostname
        ORDER BY sum(m.act_exec_time) DESC NULLS LAST, s.executable_id NULLS LAST
    )::INTEGER AS place,
    left(min(s.stmt_text), 200) AS stmt_text,
    count(*) AS num_execs,
    sum(m.act_exec_time)::BIGINT AS sum_act_exec_time,
    sum(m.system_cpu_time)::BIGINT AS sum_system_cpu_time,
    sum(m.user_cpu_time)::BIGINT AS sum_user_cpu_time,
    sum(m.pool_data_l_reads)::BIGINT AS sum_pool_data_l_reads,
    sum(m.pool_data_p_reads)::BIGINT AS sum_pool_data_p_reads,
    sum(m.pool_index_l_reads)::BIGINT AS sum_pool_index_l_reads,
    sum(m.pool_index_p_reads)::BIGINT AS sum_pool_index_p_reads
FROM (FROM records WHERE record_type = 'ACTIVITYSTMT') s
LEFT JOIN (FROM records WHERE record_type = 'ACTIVITY') m
    USING (hostname, appl_id, uow_id, activity_id)
GROUP BY hostname, s.executable_id
