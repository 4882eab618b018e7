WITH listed AS (
    SELECT
        hostname, explain_requester, explain_time, operator_id, position,
        trim(p.how_applied, ' ') AS how_applied,
        left(p.predicate_text, 80) AS predicate_text,
        CASE how_applied WHEN 'START' THEN 1 WHEN 'STOP' THEN 2 WHEN 'SARG' THEN 3 ELSE 4 END
            AS stage
    FROM (
        SELECT *, generate_subscripts(predicates, 1) AS position, unnest(predicates) AS p
        FROM plan_operators
    )
), measured AS (
    SELECT
        *,
        row_number() OVER (plan ORDER BY operator_id, stage, position)::INTEGER AS line_no,
        if(row_number() OVER (node ORDER BY stage, position) = 1, operator_id || ' - ', '') AS lead,
        (4 + max(length(operator_id::VARCHAR)) OVER plan)::INTEGER AS lead_width,
        (max(length(how_applied)) OVER node)::INTEGER AS how_width
    FROM listed
    WINDOW
        plan AS (PARTITION BY hostname, explain_requester, explain_time),
        node AS (PARTITION BY hostname, explain_requester, explain_time, operator_id)
)
SELECT
    hostname, explain_requester, explain_time, line_no, operator_id, how_applied, predicate_text,
    left(
        lpad(lead, lead_width, ' ') || lpad(how_applied, how_width, ' ') || ' ' || predicate_text,
        100
    ) AS line
FROM measured
