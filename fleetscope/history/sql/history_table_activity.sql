WITH readings AS (
    FROM (SELECT DISTINCT * FROM table_samples WHERE rtrim(tabschema, ' ') = 'APP')
    UNPIVOT INCLUDE NULLS (now FOR counter IN (
        rows_read, rows_inserted, rows_updated, rows_deleted, table_scans, lock_wait_time,
        lock_wait_time_global, lock_waits, lock_escals, lock_escals_global, stats_rows_modified,
        overflow_accesses, overflow_creates
    ))
), compared AS (
    SELECT *, lag(now) OVER series AS was
    FROM readings
    WINDOW series AS (
        PARTITION BY hostname, member, tabschema, tabname, data_partition_id, counter ORDER BY ts
    )
    QUALIFY lag(ts) OVER series IS NOT NULL
), counted AS (
    SELECT
        hostname, tabname, ts::DATE AS dt,
        count(DISTINCT (member, tabschema, data_partition_id, ts)) AS intervals,
        count(DISTINCT (member, tabschema, data_partition_id, ts)) FILTER (now < was) AS decreases
    FROM compared
    GROUP BY ALL
), summed AS (
    FROM (
        SELECT
            hostname, tabname, ts::DATE AS dt, counter,
            if(now < was, now, now - was)::DECIMAL(38, 0) AS increase
        FROM compared
    ) PIVOT (sum(increase) FOR counter IN (
        rows_read, rows_inserted, rows_updated, rows_deleted, table_scans, lock_wait_time,
        lock_wait_time_global, lock_waits, lock_escals, lock_escals_global, stats_rows_modified,
        overflow_accesses, overflow_creates
    ))
)
SELECT * FROM counted JOIN summed USING (hostname, tabname, dt)
