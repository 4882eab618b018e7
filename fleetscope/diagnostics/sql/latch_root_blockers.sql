WITH RECURSIVE data_lines AS (
    SELECT hostname, ts, kind, regexp_extract_all(line, '[^ \t]+') AS f
    FROM (SELECT hostname, ts, kind, unnest(string_split(body, chr(10))) AS line FROM diag_dumps)
    WHERE line LIKE '0x%'
), handles AS (
    SELECT hostname, ts, try_cast(f[4] AS BIGINT) AS thread, min(try_cast(f[2] AS BIGINT)) AS handle
    FROM data_lines
    WHERE kind = 'agents' AND len(f) >= 5
        AND f[2] SIMILAR TO '\d{1,18}' AND f[4] SIMILAR TO '\d{1,18}'
    GROUP BY ALL
), latches AS (
    SELECT
        hostname, ts, f[6] AS latchtype,
        try_cast(f[2] AS BIGINT) AS holder, nullif(try_cast(f[3] AS BIGINT), 0) AS waiter
    FROM data_lines
    WHERE kind = 'latches' AND len(f) >= 7
        AND f[2] SIMILAR TO '\d{1,18}' AND f[3] SIMILAR TO '\d{1,18}'
), waits AS (
    SELECT *, count(*) OVER (PARTITION BY hostname, ts) AS longest_possible
    FROM (SELECT DISTINCT hostname, ts, holder, waiter FROM latches WHERE waiter IS NOT NULL)
), chains AS (
    SELECT w.hostname, w.ts, w.holder AS thread, w.waiter, 1 AS steps
    FROM waits w ANTI JOIN waits v
        ON v.hostname = w.hostname AND v.ts = w.ts AND v.waiter = w.holder
    UNION
    SELECT c.hostname, c.ts, c.thread, w.waiter, c.steps + 1
    FROM chains c JOIN waits w ON w.hostname = c.hostname AND w.ts = c.ts AND w.holder = c.waiter
    WHERE c.steps < w.longest_possible
)
SELECT
    hostname, ts, thread AS root_thread, handle AS root_handle,
    count(*) FILTER (steps = 1) AS direct_waiters,
    count(*) AS blocked_threads,
    max(steps) AS chain_length
FROM (SELECT hostname, ts, thread, waiter, min(steps) AS steps FROM chains GROUP BY ALL)
LEFT JOIN handles USING (hostname, ts, thread)
GROUP BY ALL
