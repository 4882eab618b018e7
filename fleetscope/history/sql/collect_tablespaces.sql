WITH listed AS (
    SELECT hostname, ts, member, unnest(tablespaces, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, tablespaces FROM db_samples)
)
SELECT
    * EXCLUDE (hostname, ts, member) REPLACE (left(tbsp_name, 30) AS tbsp_name),
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM listed
