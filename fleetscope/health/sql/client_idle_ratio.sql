WITH listed AS (
    SELECT hostname, ts, member, unnest(connections, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, connections FROM db_samples)
)
SELECT
    hostname, ts, member,
    count(*) AS connection_count,
    count(*) FILTER (total_request_time = 0) AS idle_connections,
    sum(client_idle_wait_time)::BIGINT AS idle_wait_ms,
    sum(total_request_time)::BIGINT AS request_ms,
    (
        (100 * (idle_wait_ms::HUGEINT - 60000 * idle_connections) // nullif(request_ms, 0)) * 0.01
    )::DECIMAL(31, 2) AS idle_ratio
FROM listed
GROUP BY hostname, ts, member
