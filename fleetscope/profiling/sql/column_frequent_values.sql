WITH cells AS (
    SELECT column_name, NULL::BIGINT AS number, text
    FROM monitor_events UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            hostname, record_type, appl_id, appl_name, stmt_text, stmt_value_data
        )
    )
    UNION ALL
    SELECT column_name, number, number::VARCHAR
    FROM monitor_events UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (event_id, uow_id, act_exec_time, user_cpu_time)
    )
)
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, text)::INTEGER
        AS seqno,
    text AS col_value,
    count(*) AS value_count
FROM cells
WHERE text IS NOT NULL
GROUP BY column_name, number, text
QUALIFY seqno <= 10
