SELECT
    hostname, member, tabschema, tabname, data_partition_id, ts, received_at, table_scans,
    rows_read, rows_inserted, rows_updated, rows_deleted, overflow_accesses, overflow_creates,
    page_reorgs,
    CASE
        WHEN max(received_at) OVER object < TIMESTAMP '2025-02-01' THEN 'kept'
        WHEN min(received_at) OVER object < TIMESTAMP '2025-02-01' THEN 'updated'
        ELSE 'inserted'
    END AS last_change
FROM table_samples
WINDOW object AS (PARTITION BY hostname, member, tabschema, tabname, data_partition_id)
QUALIFY row_number() OVER (object ORDER BY received_at DESC, ts DESC) = 1
