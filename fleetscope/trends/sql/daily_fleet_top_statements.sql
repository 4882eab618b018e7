WITH paired AS (
    SELECT
        hostname, ts, stmtid, stmt_text, total_cpu_time AS cpu, num_executions AS runs,
        lag(total_cpu_time, 1, 0) OVER entry AS cpu_before,
        lag(num_executions, 1, 0) OVER entry AS runs_before
    FROM (SELECT DISTINCT * FROM stmt_samples)
    WINDOW entry AS (PARTITION BY hostname, member, executable_id ORDER BY ts)
), daily AS (
    SELECT
        ts::DATE AS dt, stmtid,
        sum(if(cpu < cpu_before, cpu, cpu - cpu_before))::BIGINT AS cpu_time,
        sum(if(runs < runs_before, runs, runs - runs_before))::BIGINT AS executions,
        count(DISTINCT hostname) AS host_count,
        left(min(stmt_text), 200) AS stmt_text
    FROM paired
    WHERE stmtid IS NOT NULL
    GROUP BY ALL
)
SELECT
    dt, stmtid,
    row_number() OVER (PARTITION BY dt ORDER BY cpu_time DESC NULLS LAST, stmtid)::INTEGER AS place,
    cpu_time, executions, host_count, stmt_text
FROM daily
QUALIFY place <= 5
