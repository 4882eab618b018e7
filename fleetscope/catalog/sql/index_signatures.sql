SELECT
    hostname, tabschema, tabname,
    left(i.indschema, 12) AS indschema, left(i.indname, 25) AS indname, i.uniquerule,
    (
        SELECT left(string_agg(piece, '' ORDER BY colseq NULLS LAST, piece), 100)
        FROM (
            SELECT
                k.colseq,
                CASE k.colorder WHEN 'A' THEN '+' WHEN 'D' THEN '-' WHEN 'I' THEN '|' END
                    || k.colname AS piece
            FROM (SELECT unnest(i.keycols) AS k)
        )
    ) AS colnames
FROM (SELECT *, unnest(indexes) AS i FROM catalog_tables)
