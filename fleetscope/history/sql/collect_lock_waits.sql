WITH listed AS (
    SELECT hostname, ts, member, unnest(waiting_locks, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, waiting_locks FROM db_samples)
)
SELECT
    * EXCLUDE (hostname, ts, member),
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM listed
