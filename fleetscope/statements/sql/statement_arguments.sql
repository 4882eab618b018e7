WITH records AS (SELECT DISTINCT * FROM monitor_events)
SELECT
    hostname, event_id, s.stmt_text,
    count(*) AS argument_count,
    string_agg(
        a.stmt_value_data, ' | '
        ORDER BY event_timestamp, a.stmt_value_index NULLS LAST, a.record_id
    ) AS argument_values
FROM records s JOIN records a USING (hostname, event_id, event_timestamp)
WHERE s.record_type = 'PKGCACHE' AND a.record_type = 'PKGCACHE_ARG'
GROUP BY hostname, event_id, s.stmt_text
