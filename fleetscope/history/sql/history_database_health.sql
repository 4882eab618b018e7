WITH samples AS (
    SELECT
        *, time_bucket(to_seconds(interval_s), ts, TIMESTAMP '1970-01-01') AS window_start,
        db_conn_time > lag(db_conn_time) OVER (
            PARTITION BY interval_s, hostname, member ORDER BY ts
        ) AS restarted
    FROM (SELECT DISTINCT ON (hostname, member, ts) * FROM db_samples),
        (VALUES (1800), (86400)) AS lengths(interval_s)
), increases AS (
    SELECT
        interval_s, hostname, window_start, counter,
        if(now < lag(now) OVER series, now, now - lag(now) OVER series)::DECIMAL(38, 0) AS increase
    FROM samples UNPIVOT INCLUDE NULLS (now FOR counter IN (
        total_app_commits, total_app_rollbacks, total_act_time, total_act_wait_time, lock_wait_time,
        log_buffer_wait_time, total_extended_latch_wait_time, deadlocks, lock_timeouts, lock_escals
    ))
    WINDOW series AS (PARTITION BY interval_s, hostname, member, counter ORDER BY ts)
), summed AS (
    FROM increases PIVOT (sum(increase) FOR counter IN (
        total_app_commits, total_app_rollbacks, total_act_time, total_act_wait_time, lock_wait_time,
        log_buffer_wait_time, total_extended_latch_wait_time, deadlocks, lock_timeouts, lock_escals
    ))
), counted AS (
    SELECT
        interval_s, hostname, window_start, count(*) AS samples,
        count(*) FILTER (restarted) AS restarts, max(epoch_us(ts) - epoch_us(last_backup)) AS age
    FROM samples
    GROUP BY ALL
)
SELECT
    * EXCLUDE (age),
    try((100 * total_act_wait_time::HUGEINT // total_act_time::HUGEINT)::BIGINT) AS wait_pct,
    age AS max_backup_age_us
FROM counted JOIN summed USING (interval_s, hostname, window_start)
