WITH dynamic AS (
    SELECT DISTINCT
        *, pool_temp_data_l_reads + pool_temp_xda_l_reads + pool_temp_index_l_reads AS temp_reads
    FROM stmt_samples
    WHERE section_type = 'D'
), shares AS (
    SELECT
        *,
        10000 * temp_reads::HUGEINT // (sum(temp_reads) OVER poll + 1) AS temp_share,
        10000 * rows_read::HUGEINT // (sum(rows_read) OVER poll + 1) AS pct_rows_read,
        10000 * total_cpu_time::HUGEINT // (sum(total_cpu_time) OVER poll + 1) AS pct_cpu,
        10000 * stmt_exec_time::HUGEINT // (sum(stmt_exec_time) OVER poll + 1) AS pct_exec_time,
        10000 * total_section_sort_time::HUGEINT
            // (sum(total_section_sort_time) OVER poll + 1) AS pct_sort_time,
        10000 * num_executions::HUGEINT // (sum(num_executions) OVER poll + 1) AS pct_executions
    FROM dynamic
    WINDOW poll AS (PARTITION BY hostname, ts)
)
SELECT
    hostname, ts, member, hex(executable_id) AS executable_hex,
    row_number() OVER (
        PARTITION BY hostname, ts ORDER BY temp_reads DESC NULLS LAST, executable_id, member
    )::INTEGER AS place,
    insert_timestamp, stmt_text, temp_reads, (temp_share * 0.01)::DECIMAL(31, 2) AS pct_temp,
    rows_read, total_cpu_time, stmt_exec_time, total_section_sort_time, num_executions,
    (COLUMNS('^pct_') * 0.01)::DECIMAL(31, 2),
    ((100 * stmt_exec_time::HUGEINT // (num_executions::HUGEINT + 1)) * 0.01)::DECIMAL(31, 2)
        AS avg_exec_time
FROM shares
QUALIFY place <= 20
