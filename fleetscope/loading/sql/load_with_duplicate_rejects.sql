SELECT
    record_id, hostname, appl_id, uow_id, activity_id, time_completed, act_exec_time,
    CASE
        WHEN appl_id IS NULL OR uow_id IS NULL OR activity_id IS NULL THEN 'null_key'
        WHEN row_number() OVER same_key = 1 THEN 'accepted'
        ELSE 'duplicate'
    END AS outcome
FROM monitor_events
WHERE record_type = 'ACTIVITY'
WINDOW same_key AS (PARTITION BY hostname, appl_id, uow_id, activity_id ORDER BY record_id)
