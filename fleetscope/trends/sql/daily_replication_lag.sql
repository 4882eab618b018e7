WITH listed AS (
    SELECT hostname, ts, member, unnest(standbys, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, standbys FROM db_samples)
)
SELECT
    hostname, ts::DATE AS dt,
    count(*) AS readings,
    count(*) FILTER (hadr_connect_status <> 'CONNECTED') AS not_connected,
    max(hadr_log_gap) AS max_log_gap,
    avg(hadr_log_gap) AS avg_log_gap,
    max(epoch_us(primary_log_time) - epoch_us(standby_replay_log_time)) AS max_replay_lag_us
FROM listed
GROUP BY ALL
