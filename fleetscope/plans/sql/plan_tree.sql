WITH RECURSIVE edges AS (
    SELECT DISTINCT hostname, explain_requester, explain_time, operator_id, s.source_id
    FROM (SELECT *, unnest(streams) AS s FROM plan_operators)
    WHERE s.source_id > 0 AND s.object_name IS NULL
), paths AS (
    SELECT DISTINCT
        hostname, explain_requester, explain_time, 1 AS operator_id, [1] AS trail, false AS is_cycle
    FROM plan_operators
    UNION ALL
    SELECT
        hostname, explain_requester, explain_time,
        source_id, list_append(trail, source_id), list_contains(trail, source_id)
    FROM paths JOIN edges USING (hostname, explain_requester, explain_time, operator_id)
    WHERE NOT is_cycle AND len(trail) <= 100
)
SELECT
    hostname, explain_requester, explain_time,
    array_to_string([printf('%03d', step) FOR step IN trail], '/') AS path,
    operator_id, (len(trail) - 1)::INTEGER AS depth, is_cycle,
    trim(operator_type, ' ') AS operator_type,
    explain_time = max(explain_time) OVER (PARTITION BY hostname, explain_requester) AS is_latest
FROM paths LEFT JOIN plan_operators USING (hostname, explain_requester, explain_time, operator_id)
