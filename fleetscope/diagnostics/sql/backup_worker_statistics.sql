WITH lines AS (
    SELECT hostname, ts, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM diag_dumps WHERE kind = 'backup')
), placed AS (
    SELECT
        hostname, ts,
        regexp_extract_all(line, '[^ \t]+') AS f,
        last_value(
            CASE left(line, 3) WHEN 'BM#' THEN 'reader' WHEN 'MC#' THEN 'writer' END IGNORE NULLS
        ) OVER (PARTITION BY hostname, ts ORDER BY line_no) AS worker_role
    FROM lines
), workers AS (
    SELECT hostname, ts, worker_role, f
    FROM placed
    WHERE worker_role = 'reader'
        AND array_to_string(f, ' ') SIMILAR TO '\d{3}( \d{1,15}\.\d\d){5}( \d{1,15}){4}'
    UNION ALL
    SELECT hostname, ts, worker_role, [f[1], f[2], f[3], NULL, f[4], f[5], f[6], f[7]]
    FROM placed
    WHERE worker_role = 'writer'
        AND array_to_string(f, ' ') SIMILAR TO '\d{3}( \d{1,15}\.\d\d){4}( \d{1,15}){2}'
)
SELECT
    hostname, ts, worker_role,
    f[1]::INTEGER AS worker_no,
    f[2]::DECIMAL(31, 2) AS total_s, f[3]::DECIMAL(31, 2) AS io_s, f[4]::DECIMAL(31, 2) AS compr_s,
    f[5]::DECIMAL(31, 2) AS msgq_s, f[6]::DECIMAL(31, 2) AS waitq_s,
    f[7]::BIGINT AS buffers, f[8]::BIGINT AS kbytes, f[9]::BIGINT AS compr_kbytes,
    (
        (10000 * (100 * waitq_s)::HUGEINT // nullif((100 * total_s)::HUGEINT, 0)) * 0.01
    )::DECIMAL(31, 2) AS idle_pct,
    (
        (10000 * kbytes::HUGEINT // nullif(sum(f[8]::BIGINT) OVER team, 0)) * 0.01
    )::DECIMAL(31, 2) AS kbytes_pct
FROM workers
WINDOW team AS (PARTITION BY hostname, ts, worker_role)
