WITH listed AS (
    SELECT hostname, ts, member, unnest(activities, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, activities FROM db_samples)
)
SELECT
    * EXCLUDE (hostname, ts, member, application_handle, activity_type, stmt_text),
    if(rows_read > 0, rows_returned // rows_read, 0) AS rows_returned_per_read,
    ((100000 * rows_returned::HUGEINT // nullif(rows_read, 0)) * 0.00001)::DECIMAL(31, 5)
        AS returned_per_read_precise,
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM listed
