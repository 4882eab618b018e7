WITH placed AS (
    SELECT
        column_name, boundary,
        row_number() OVER (col ORDER BY boundary) AS position,
        count(*) OVER (col ORDER BY boundary) AS rows_at_or_below,
        count(*) OVER col AS n
    FROM table_samples UNPIVOT (
        boundary FOR column_name IN (
            rows_read, table_scans, rows_inserted, rows_updated, rows_deleted, overflow_accesses,
            lock_wait_time
        )
    )
    WINDOW col AS (PARTITION BY column_name)
)
SELECT column_name, seqno::INTEGER AS seqno, boundary, rows_at_or_below
FROM (SELECT *, unnest(range(1, 21)) AS seqno FROM placed)
WHERE position = (seqno * n + 19) // 20
