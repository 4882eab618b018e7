WITH listed AS (
    SELECT hostname, ts, member, unnest(waiting_locks, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, waiting_locks FROM db_samples)
)
SELECT
    hostname, ts, lock_name, lock_object_type,
    count(*) AS waiters,
    count(*) FILTER (lock_escalation = 'Y') AS escalations,
    max(epoch_us(ts) - epoch_us(lock_wait_start_time)) AS longest_wait_us
FROM listed
GROUP BY ALL
