WITH figures AS (
    SELECT DISTINCT
        hostname, ts, member, workload,
        rows_read // nullif(rows_returned, 0) AS read_efficiency_int,
        CASE
            WHEN coalesce(rows_returned, 0) = 0 THEN -1
            ELSE (100000 * rows_read::HUGEINT // rows_returned) * 0.00001
        END::DECIMAL(31, 5) AS read_efficiency,
        100 - 100 * (pool_async_data_reads::HUGEINT + pool_async_index_reads + pool_async_col_reads)
            // (pool_data_p_reads::HUGEINT + pool_index_p_reads + pool_col_p_reads + 1) AS sync,
        (1000 * (pkg_cache_lookups::HUGEINT - pkg_cache_inserts) // nullif(pkg_cache_lookups, 0))
            * 0.001 AS hits
    FROM db_samples
)
SELECT
    hostname, ts, member, read_efficiency_int, read_efficiency,
    CASE
        WHEN read_efficiency > 1000 THEN 'very bad'
        WHEN read_efficiency > 100 THEN 'poor'
        WHEN read_efficiency > 10 THEN 'potentially acceptable'
        WHEN read_efficiency <> -1 THEN 'very good'
    END AS efficiency_band,
    sync::BIGINT AS sync_read_pct,
    CASE
        WHEN sync IS NULL THEN NULL
        WHEN workload = 'DWH' AND sync > 50 THEN 'excellent'
        WHEN workload = 'DWH' AND sync > 25 THEN 'good'
        WHEN sync > 90 THEN 'excellent'
        WHEN sync > 80 THEN 'good'
        WHEN sync > 50 THEN 'marginal'
        ELSE 'needs work'
    END AS sync_band,
    hits::DECIMAL(31, 3) AS cache_hit_ratio
FROM figures
