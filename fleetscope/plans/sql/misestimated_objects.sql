WITH flows AS (
    SELECT
        hostname, explain_requester, explain_time, operator_id,
        list_max([
            round(a.actual_value) FOR a IN actuals IF a.actual_type LIKE 'CARDINALITY%'
        ]) AS got,
        unnest(streams, recursive := true)
    FROM plan_operators
), outputs AS (
    SELECT
        hostname, explain_requester, explain_time, source_id AS operator_id,
        max(round(stream_count)) AS expected
    FROM flows
    GROUP BY ALL
), compared AS (
    SELECT DISTINCT
        hostname, explain_requester, explain_time, operator_id, rtrim(object_name, ' ') AS name,
        greatest(expected, 1) AS estimate, greatest(got, 1) AS actual,
        greatest(estimate, actual) / least(estimate, actual) AS factor
    FROM flows JOIN outputs USING (hostname, explain_requester, explain_time, operator_id)
    WHERE object_name IS NOT NULL AND got IS NOT NULL AND expected IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY hostname, name
        ORDER BY factor DESC, explain_time DESC, explain_requester, operator_id
    ) AS place
    FROM compared
)
SELECT
    hostname, name AS object_name, count(*) AS operators,
    count(DISTINCT (explain_requester, explain_time)) AS plans,
    count(*) FILTER (estimate < actual) AS too_low,
    count(*) FILTER (estimate > actual) AS too_high,
    median(factor) AS median_factor, max(factor) AS max_factor,
    arg_min(explain_requester, place) AS worst_requester,
    arg_min(explain_time, place) AS worst_time,
    arg_min(operator_id, place) AS worst_operator_id
FROM ranked
GROUP BY hostname, name
