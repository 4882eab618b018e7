WITH paired AS (
    SELECT s AS c, lag(s) OVER (PARTITION BY hostname, member ORDER BY ts) AS p
    FROM (
        SELECT DISTINCT
            hostname, ts, member, total_app_commits AS commits, total_app_rollbacks AS rollbacks,
            activities_completed AS activities
        FROM db_samples
    ) s
)
SELECT
    c.hostname, c.ts, c.member, p.ts AS previous_ts,
    (epoch_us(c.ts) - epoch_us(p.ts)) / 1000000 AS elapsed_s,
    if(c.commits < p.commits, c.commits, c.commits - p.commits) / elapsed_s AS commits_per_s,
    if(c.rollbacks < p.rollbacks, c.rollbacks, c.rollbacks - p.rollbacks) / elapsed_s
        AS rollbacks_per_s,
    if(c.activities < p.activities, c.activities, c.activities - p.activities) / elapsed_s
        AS activities_per_s
FROM paired
WHERE p.ts IS NOT NULL
