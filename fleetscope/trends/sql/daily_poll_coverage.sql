WITH arrivals AS (
    SELECT
        hostname, member, ts,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY hostname, member ORDER BY ts)) AS silence,
        epoch_us(min(received_at)) - epoch_us(ts) AS delay
    FROM db_samples
    GROUP BY hostname, member, ts
)
SELECT
    hostname, ts::DATE AS dt, count(*) AS samples, count(DISTINCT member) AS members,
    count(*) FILTER (silence > 30 * 60e6) AS gaps, max(silence) AS max_silence_us,
    count(*) FILTER (delay > 15 * 60e6) AS late_samples, max(delay) AS max_delay_us
FROM arrivals
GROUP BY hostname, dt
