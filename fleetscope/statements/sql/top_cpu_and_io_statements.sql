WITH timed AS (
    SELECT DISTINCT *, 'cpu' AS ranking, total_cpu_time // 1000 AS time_ms
    FROM stmt_samples
    UNION ALL
    SELECT DISTINCT *, 'io', pool_read_time + pool_write_time + direct_read_time + direct_write_time
    FROM stmt_samples
)
SELECT
    hostname, ts, ranking,
    row_number() OVER (
        PARTITION BY hostname, ts, ranking ORDER BY time_ms DESC NULLS LAST, executable_id, member
    )::INTEGER AS place,
    member, hex(executable_id) AS executable_hex, time_ms, stmt_exec_time, num_executions, stmt_text
FROM timed
QUALIFY place <= 5
