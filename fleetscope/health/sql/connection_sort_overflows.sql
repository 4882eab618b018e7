WITH listed AS (
    SELECT hostname, ts, member, unnest(connections, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, connections FROM db_samples)
)
SELECT
    hostname, ts, member, application_handle, total_sorts, sort_overflows,
    if(total_sorts = 0, 0, 100 * (sort_overflows // total_sorts)) AS percentage_overflows,
    if(
        total_sorts = 0, 0, (10000 * sort_overflows::HUGEINT // total_sorts) * 0.01
    )::DECIMAL(31, 2) AS overflow_pct_precise
FROM listed
