WITH measured AS (
    SELECT DISTINCT *, total_act_time // nullif(num_exec_with_metrics, 0) AS avg_act_time
    FROM stmt_samples
    WHERE num_exec_with_metrics > 0 AND total_act_time > 0
)
SELECT
    hostname, ts, member, hex(executable_id) AS executable_hex,
    row_number() OVER (
        PARTITION BY hostname, ts, member ORDER BY avg_act_time DESC, executable_id
    )::INTEGER AS place,
    num_exec_with_metrics, total_act_time, avg_act_time, max_coord_stmt_exec_time, stmt_text
FROM measured
WHERE max_coord_stmt_exec_time // (1 + avg_act_time::HUGEINT) > 5
QUALIFY place <= 10
