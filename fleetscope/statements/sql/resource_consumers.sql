WITH shares AS (
    SELECT
        *,
        10000 * rows_read::HUGEINT // nullif(sum(rows_read) OVER poll, 0) AS pct_rows_read,
        10000 * total_cpu_time::HUGEINT // nullif(sum(total_cpu_time) OVER poll, 0) AS pct_cpu,
        10000 * stmt_exec_time::HUGEINT
            // nullif(sum(stmt_exec_time) OVER poll, 0) AS pct_exec_time,
        10000 * total_section_sort_time::HUGEINT
            // nullif(sum(total_section_sort_time) OVER poll, 0) AS pct_sort_time,
        10000 * num_executions::HUGEINT
            // nullif(sum(num_executions) OVER poll, 0) AS pct_executions
    FROM (SELECT DISTINCT * FROM stmt_samples WHERE section_type = 'D')
    WINDOW poll AS (PARTITION BY hostname, ts)
)
SELECT
    hostname, ts, member, hex(executable_id) AS executable_hex,
    row_number() OVER (
        PARTITION BY hostname, ts ORDER BY rows_read DESC NULLS LAST, executable_id, member
    )::INTEGER AS place,
    left(stmt_text, 300) AS stmt_text,
    rows_read, total_cpu_time, stmt_exec_time, total_section_sort_time, num_executions,
    (COLUMNS('^pct_') * 0.01)::DECIMAL(31, 2),
    ((100 * stmt_exec_time::HUGEINT // nullif(num_executions, 0)) * 0.01)::DECIMAL(31, 2)
        AS avg_exec_time
FROM shares
WHERE greatest(pct_rows_read, pct_cpu, pct_exec_time, pct_sort_time, pct_executions) > 1000
QUALIFY place <= 20
