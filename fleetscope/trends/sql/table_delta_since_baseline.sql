WITH latest AS (
    SELECT DISTINCT * FROM table_samples QUALIFY ts = max(ts) OVER (PARTITION BY hostname)
), baseline AS (
    SELECT DISTINCT * FROM table_samples WHERE ts < TIMESTAMP '2025-02-01'
    QUALIFY ts = max(ts) OVER (PARTITION BY hostname)
)
SELECT
    c.hostname, c.member, c.tabschema, c.tabname, c.data_partition_id, c.ts,
    p.ts AS baseline_timestamp,
    c.tab_type, c.tab_file_id, c.tbsp_id, c.index_tbsp_id, c.long_tbsp_id,
    c.table_scans - coalesce(p.table_scans, 0)
        + if(c.table_scans < p.table_scans, 9223372036854775807, 0) AS table_scans,
    c.rows_read - coalesce(p.rows_read, 0)
        + if(c.rows_read < p.rows_read, 9223372036854775807, 0) AS rows_read,
    c.rows_inserted - coalesce(p.rows_inserted, 0)
        + if(c.rows_inserted < p.rows_inserted, 9223372036854775807, 0) AS rows_inserted,
    c.rows_updated - coalesce(p.rows_updated, 0)
        + if(c.rows_updated < p.rows_updated, 9223372036854775807, 0) AS rows_updated,
    c.rows_deleted - coalesce(p.rows_deleted, 0)
        + if(c.rows_deleted < p.rows_deleted, 9223372036854775807, 0) AS rows_deleted,
    c.overflow_accesses - coalesce(p.overflow_accesses, 0)
        + if(c.overflow_accesses < p.overflow_accesses, 9223372036854775807, 0)
        AS overflow_accesses,
    c.overflow_creates - coalesce(p.overflow_creates, 0)
        + if(c.overflow_creates < p.overflow_creates, 9223372036854775807, 0)
        AS overflow_creates,
    c.page_reorgs - coalesce(p.page_reorgs, 0)
        + if(c.page_reorgs < p.page_reorgs, 9223372036854775807, 0) AS page_reorgs
FROM latest c
LEFT JOIN baseline p ON p.hostname = c.hostname AND p.member = c.member
    AND p.tabschema = c.tabschema AND p.tabname = c.tabname
    AND p.data_partition_id IS NOT DISTINCT FROM c.data_partition_id
