WITH data_lines AS (
    SELECT hostname, ts, kind, regexp_extract_all(line, '[^ \t]+') AS f
    FROM (SELECT hostname, ts, kind, unnest(string_split(body, chr(10))) AS line FROM diag_dumps)
    WHERE line LIKE '0x%'
), handles AS (
    SELECT hostname, ts, try_cast(f[4] AS BIGINT) AS thread, min(try_cast(f[2] AS BIGINT)) AS handle
    FROM data_lines
    WHERE kind = 'agents' AND len(f) >= 5
        AND f[2] SIMILAR TO '\d{1,18}' AND f[4] SIMILAR TO '\d{1,18}'
    GROUP BY ALL
), threads AS (
    SELECT
        hostname, ts, try_cast(f[2] AS BIGINT) AS thread,
        max(try_cast(f[4] AS BIGINT) + try_cast(f[5] AS BIGINT)) AS cpu
    FROM data_lines
    WHERE kind = 'threads' AND f[2] SIMILAR TO '\d{1,18}'
        AND f[4] SIMILAR TO '\d{1,18}' AND f[5] SIMILAR TO '\d{1,18}'
    GROUP BY ALL
), pairs AS (
    SELECT hostname, ts, lag(ts) OVER (PARTITION BY hostname ORDER BY ts) AS previous_ts
    FROM diag_dumps
    WHERE kind = 'threads'
    QUALIFY previous_ts >= ts - INTERVAL 60 SECOND
), used AS (
    SELECT
        c.hostname, c.ts, previous_ts, c.thread, if(c.cpu < p.cpu, c.cpu, c.cpu - p.cpu) AS cpu_ms
    FROM threads c
    JOIN pairs USING (hostname, ts)
    JOIN threads p ON p.hostname = c.hostname AND p.ts = previous_ts AND p.thread = c.thread
)
SELECT
    hostname, ts,
    row_number() OVER (PARTITION BY hostname, ts ORDER BY cpu_ms DESC, thread)::INTEGER AS place,
    previous_ts, thread AS thread_id, cpu_ms, handle AS application_handle
FROM used LEFT JOIN handles USING (hostname, ts, thread)
QUALIFY place <= 10
