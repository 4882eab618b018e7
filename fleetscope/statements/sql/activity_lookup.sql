SELECT DISTINCT
    s.record_id AS statement_record_id, a.record_id AS activity_record_id,
    s.hostname, left(a.appl_id, 28) AS appl_id, a.uow_id, a.activity_id, a.time_completed,
    left(a.appl_name, 20) AS appl_name, octet_length(a.section_actuals)::INTEGER AS actuals_bytes,
    hex(s.executable_id) AS executable_hex, left(s.stmt_text, 50) AS stmt_text
FROM monitor_events s JOIN monitor_events a USING (hostname, appl_id, uow_id, activity_id)
WHERE s.record_type = 'ACTIVITYSTMT' AND a.record_type = 'ACTIVITY'
    AND contains(s.stmt_text, 'POLICY')
