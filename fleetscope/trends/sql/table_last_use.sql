WITH compared AS (
    SELECT
        hostname, tabschema, tabname, ts,
        (rows_read > 0 AND rows_read <> lag(rows_read) OVER object)
            OR (table_scans > 0 AND table_scans <> lag(table_scans) OVER object) AS was_read,
        (rows_inserted > 0 AND rows_inserted <> lag(rows_inserted) OVER object)
            OR (rows_updated > 0 AND rows_updated <> lag(rows_updated) OVER object)
            OR (rows_deleted > 0 AND rows_deleted <> lag(rows_deleted) OVER object) AS was_changed
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM table_samples)
    WINDOW object AS (
        PARTITION BY hostname, member, tabschema, tabname, data_partition_id ORDER BY ts
    )
)
SELECT
    hostname, tabschema, tabname, min(ts) AS first_seen, max(ts) AS last_seen,
    max(ts) FILTER (was_read) AS last_read, max(ts) FILTER (was_changed) AS last_changed,
    (last_seen::DATE - greatest(first_seen, last_read, last_changed)::DATE)::INTEGER AS idle_days
FROM compared
GROUP BY hostname, tabschema, tabname
