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
), counted AS (
    SELECT
        column_name, text, count(*) AS n,
        row_number() OVER (col ORDER BY number NULLS LAST, text NULLS LAST) AS from_low,
        row_number() OVER (col ORDER BY number DESC NULLS LAST, text DESC NULLS LAST) AS from_high
    FROM cells
    GROUP BY column_name, number, text
    WINDOW col AS (PARTITION BY column_name)
    UNION ALL BY NAME
    SELECT 0 AS n, unnest([
        'hostname', 'record_type', 'appl_id', 'appl_name', 'stmt_text', 'stmt_value_data',
        'event_id', 'uow_id', 'act_exec_time', 'user_cpu_time'
    ]) AS column_name
)
SELECT
    column_name,
    sum(n)::BIGINT AS card,
    count(text) AS colcard,
    sum(if(text IS NULL, n, 0))::BIGINT AS numnulls,
    max(text) FILTER (from_low = 1) AS low_value,
    max(text) FILTER (from_low = 2) AS low2key,
    max(text) FILTER (from_high = 2) AS high2key,
    max(text) FILTER (from_high = 1) AS high_value,
    sum(n * strlen(text)) / sum(n) FILTER (text IS NOT NULL) AS avgcollen
FROM counted
GROUP BY column_name
