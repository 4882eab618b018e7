WITH cached AS (
    SELECT DISTINCT *, total_act_time // nullif(num_exec_with_metrics, 0) AS time_ms
    FROM stmt_samples
    WHERE stmt_type_id LIKE 'DML, Select%' AND section_type = 'D' AND num_exec_with_metrics > 0
), captured AS (
    SELECT DISTINCT *, max_coord_stmt_exec_time AS time_ms
    FROM monitor_events
    WHERE stmt_type_id LIKE 'DML, Select%' AND record_type = 'PKGCACHE'
        AND octet_length(section_env) > 0
)
SELECT
    'cache' AS origin, hostname, ts, member,
    row_number() OVER (
        PARTITION BY hostname, ts, member ORDER BY time_ms DESC NULLS LAST, executable_id
    )::INTEGER AS place,
    hex(executable_id) AS executable_hex, time_ms, stmt_text
FROM cached
QUALIFY place <= 10
UNION ALL
SELECT
    'captured', hostname, event_timestamp, NULL,
    row_number() OVER (
        PARTITION BY hostname ORDER BY time_ms DESC NULLS LAST, record_id
    )::INTEGER AS place,
    hex(executable_id), time_ms, stmt_text
FROM captured
QUALIFY place <= 2
