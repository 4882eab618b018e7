WITH flows AS (
    SELECT
        hostname, explain_requester, explain_time, operator_id, actuals,
        unnest(streams, recursive := true)
    FROM plan_operators
), inputs AS (
    SELECT
        hostname, explain_requester, explain_time, operator_id,
        min(round(stream_count))::BIGINT AS input_rows,
        max(
            list_max([round(a.actual_value) FOR a IN actuals IF a.actual_type LIKE 'CARDINALITY%'])
        )::BIGINT AS actual_rows,
        left(string_agg(object_name, '' ORDER BY object_name), 50) AS object_names
    FROM flows
    GROUP BY ALL
), outputs AS (
    SELECT
        hostname, explain_requester, explain_time, source_id AS operator_id,
        max(round(stream_count))::BIGINT AS output_rows
    FROM flows
    GROUP BY ALL
)
SELECT
    hostname, explain_requester, explain_time, operator_id, input_rows, output_rows, actual_rows,
    CASE WHEN input_rows > 0 AND output_rows <= input_rows
        THEN round((100000 * output_rows::HUGEINT // input_rows) * 0.001, 2)
    END::DECIMAL(31, 2) AS estimate_pct,
    CASE WHEN input_rows > 0
        THEN round((100000 * actual_rows::HUGEINT // input_rows) * 0.001, 2)
    END::DECIMAL(31, 2) AS actual_pct,
    output_rows || ' of ' || input_rows || coalesce(printf(' (%6s%%)', estimate_pct::VARCHAR), '')
        AS rows_text,
    actual_rows || ' of ' || input_rows || printf(' (%6s%%)', actual_pct::VARCHAR) AS actual_text,
    object_names
FROM inputs LEFT JOIN outputs USING (hostname, explain_requester, explain_time, operator_id)
