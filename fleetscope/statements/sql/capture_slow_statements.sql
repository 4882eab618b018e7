SELECT
    s.record_id, s.hostname, s.event_id, s.event_timestamp, hex(s.executable_id) AS executable_hex,
    s.stmt_text, s.stmt_exec_time, s.max_coord_stmt_exec_time,
    count(DISTINCT a.record_id) AS argument_rows
FROM (FROM monitor_events WHERE record_type = 'PKGCACHE' AND stmt_exec_time > 100000) s
LEFT JOIN (FROM monitor_events WHERE record_type = 'PKGCACHE_ARG') a
    USING (hostname, event_id, event_timestamp)
GROUP BY ALL
