WITH data_lines AS (
    SELECT hostname, ts, kind, regexp_extract_all(line, '[^ \t]+') AS f
    FROM (SELECT hostname, ts, kind, unnest(string_split(body, chr(10))) AS line FROM diag_dumps)
    WHERE line LIKE '0x%'
)
SELECT
    hostname, ts,
    concat(f[6], ',', f[7]) AS statement_key,
    count(*) AS sessions,
    row_number() OVER (PARTITION BY hostname, ts ORDER BY sessions DESC, statement_key)::INTEGER
        AS place
FROM data_lines
WHERE kind = 'active'
GROUP BY hostname, ts, statement_key
