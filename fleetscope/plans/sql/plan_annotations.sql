WITH labelled AS (
    SELECT
        hostname, explain_requester, explain_time, operator_id,
        rtrim(a.argument_type, ' ') AS kind,
        rtrim(a.argument_value, ' ') AS setting,
        CASE
            WHEN kind = 'UNIQUE' AND setting = 'TRUE' THEN 'UNIQUE'
            WHEN kind = 'TRUNCSRT' AND setting = 'TRUE' THEN 'TOP-N'
            WHEN kind = 'SCANDIR' THEN nullif(setting, 'FORWARD')
            WHEN kind IN ('AGGMODE', 'OUTERJN') THEN setting
        END AS label
    FROM (SELECT *, unnest(arguments) AS a FROM plan_operators)
)
SELECT
    hostname, explain_requester, explain_time, operator_id,
    string_agg(label, ' ' ORDER BY kind, label) AS labels
FROM labelled
WHERE kind IN ('AGGMODE', 'OUTERJN', 'SCANDIR', 'TRUNCSRT', 'UNIQUE')
GROUP BY ALL
