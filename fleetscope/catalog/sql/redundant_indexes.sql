WITH described AS (
    SELECT DISTINCT
        hostname, tabschema, tabname, i.indschema, i.indname,
        i.uniquerule IS NOT DISTINCT FROM 'D' AS is_optional,
        [
            [
                CASE k.colorder WHEN 'A' THEN '+' WHEN 'D' THEN '-' WHEN 'I' THEN '|' END
                    || k.colname
                FOR k IN i.keycols IF k.colseq = place
            ][1]
            FOR place IN range(1, len(i.keycols) + 1)
        ] AS signed
    FROM (SELECT *, unnest(indexes) AS i FROM catalog_tables)
    WHERE i.indschema IS NOT NULL AND i.indname IS NOT NULL
),
complete AS (
    SELECT * FROM described WHERE len(signed) > 0 AND list_count(signed) = len(signed)
)
SELECT
    hostname, tabschema, tabname, a.indschema, a.indname,
    array_to_string(a.signed, '') AS colnames,
    b.indschema AS covering_indschema, b.indname AS covering_indname,
    len(b.signed)::INTEGER AS covering_columns
FROM complete AS a JOIN complete AS b USING (hostname, tabschema, tabname)
WHERE a.is_optional AND b.signed[:len(a.signed)] = a.signed
QUALIFY
    row_number() OVER (
        PARTITION BY hostname, tabschema, tabname, a.indschema, a.indname, a.signed
        ORDER BY len(b.signed) DESC, b.is_optional, b.indschema, b.indname
    ) = 1
    AND (a.indschema, a.indname) <> (b.indschema, b.indname)
