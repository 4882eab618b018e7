SELECT record_id, hostname, record_type, event_timestamp, time_completed, appl_id, act_exec_time
FROM monitor_events
WHERE time_completed IS NULL OR time_completed::DATE >= DATE '2025-03-12' - 60
