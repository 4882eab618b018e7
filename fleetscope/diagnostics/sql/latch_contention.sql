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
), latches AS (
    SELECT
        hostname, ts, f[6] AS latchtype,
        try_cast(f[2] AS BIGINT) AS holder, nullif(try_cast(f[3] AS BIGINT), 0) AS waiter
    FROM data_lines
    WHERE kind = 'latches' AND len(f) >= 7
        AND f[2] SIMILAR TO '\d{1,18}' AND f[3] SIMILAR TO '\d{1,18}'
)
SELECT
    l.hostname, l.latchtype, h.handle AS holder_handle, w.handle AS waiter_handle,
    count(*) AS samples,
    count(l.waiter) AS contended_samples
FROM latches l
LEFT JOIN handles h ON h.hostname = l.hostname AND h.ts = l.ts AND h.thread = l.holder
LEFT JOIN handles w ON w.hostname = l.hostname AND w.ts = l.ts AND w.thread = l.waiter
GROUP BY ALL
