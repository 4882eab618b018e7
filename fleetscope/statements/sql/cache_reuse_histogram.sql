WITH cached AS (
    SELECT DISTINCT
        hostname, ts, member, executable_id,
        stmt_type_id LIKE 'DML%' AS is_dml,
        CASE
            WHEN num_exec_with_metrics BETWEEN 0 AND 1 THEN '0-1'
            WHEN num_exec_with_metrics BETWEEN 2 AND 5 THEN '2-5'
            WHEN num_exec_with_metrics BETWEEN 201 AND 500 THEN '201-500'
            WHEN num_exec_with_metrics > 500 THEN 'over 500'
        END AS bucket
    FROM stmt_samples
)
SELECT
    hostname, ts, bucket, count(*) AS amount,
    (100 * count(*) // sum(count(*)) OVER (PARTITION BY hostname, ts))::BIGINT AS pct
FROM cached
WHERE is_dml
GROUP BY hostname, ts, bucket
UNION ALL
SELECT hostname, ts, 'total', count(*) FILTER (is_dml), NULL
FROM cached
GROUP BY hostname, ts
UNION ALL
SELECT hostname, ts, 'cache size', first(pckcachesz ORDER BY member), NULL
FROM db_samples SEMI JOIN cached USING (hostname, ts)
GROUP BY hostname, ts
