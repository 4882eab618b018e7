SELECT DISTINCT
    hostname, member, tabschema, tabname, data_partition_id, ts,
    NULL::TIMESTAMP AS baseline_timestamp,
    tab_type, tab_file_id, tbsp_id, index_tbsp_id, long_tbsp_id,
    table_scans, rows_read, rows_inserted, rows_updated, rows_deleted,
    overflow_accesses, overflow_creates, page_reorgs
FROM table_samples
QUALIFY ts = max(ts) OVER (PARTITION BY hostname)
