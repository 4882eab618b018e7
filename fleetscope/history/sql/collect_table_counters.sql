SELECT
    rtrim(tabschema, ' ') AS tabschema, left(tabname, 20) AS tabname,
    rows_read, rows_inserted, rows_updated, rows_deleted, table_scans, lock_wait_time,
    lock_wait_time_global, lock_waits, lock_escals, lock_escals_global, stats_rows_modified,
    overflow_accesses, overflow_creates,
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM (SELECT DISTINCT * FROM table_samples WHERE rtrim(tabschema, ' ') = 'APP')
