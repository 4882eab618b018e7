WITH declared AS (
    SELECT
        hostname, tabschema, tabname, column_no, k.colname, k.nullable, k.udt,
        if(compression IN ('B', 'V'), 2, 0) AS c,
        coalesce(k.udt.sourcename, k.typename) AS typename,
        coalesce(k.udt.length, k.length) AS length,
        CASE
            WHEN k.inline_length <> 0 THEN k.inline_length
            WHEN k.udt.metatype = 'R' THEN k.udt.inline_length
            WHEN typename = 'XML' THEN 80
            WHEN length <= 1024 THEN 68
            WHEN length <= 8192 THEN 92
            WHEN length <= 65536 THEN 116
            WHEN length <= 524000 THEN 140
            WHEN length <= 4190000 THEN 164
            WHEN length <= 134000000 THEN 196
            WHEN length <= 536000000 THEN 220
            WHEN length <= 1070000000 THEN 252
            WHEN length <= 1470000000 THEN 276
            WHEN length <= 2147483647 THEN 312
        END AS in_row
    FROM (
        SELECT *, generate_subscripts(cols, 1) AS column_no, unnest(cols) AS k FROM catalog_tables
    )
), widths AS (
    SELECT
        *,
        CASE
            WHEN typename IN (
                'SMALLINT', 'INTEGER', 'BIGINT', 'REAL', 'DOUBLE', 'DECFLOAT', 'CHARACTER', 'DATE',
                'TIME', 'TIMESTAMP'
            ) THEN length + c
            WHEN typename = 'DECIMAL' THEN (length >> 1) + 1 + c
            WHEN typename = 'VARCHAR' THEN length + 4 - c
            WHEN typename = 'GRAPHIC' THEN 2 * length + c
            WHEN typename = 'VARGRAPHIC' THEN 2 * length + 4 - c
            WHEN typename IN ('LONG VARCHAR', 'LONG VARGRAPHIC') THEN 24 - c
            WHEN typename = 'XML' THEN in_row + 3 - c
            WHEN typename IN ('CLOB', 'BLOB', 'DBCLOB') OR udt.metatype = 'R' THEN in_row + 4 - c
        END AS width
    FROM declared
), summed AS (
    SELECT
        hostname, tabschema, tabname,
        sum(width + if(c = 0 AND nullable = 'Y', 1, 0)) AS bytes,
        count(*) FILTER (width IS NULL) AS bad
    FROM widths
    GROUP BY ALL
)
SELECT
    hostname, tabschema, tabname,
    if(bad > 0, NULL, coalesce(bytes, 0) + if(compression IN ('B', 'V'), 2, 0))::BIGINT AS row_size,
    coalesce(bad, 0) AS bad_columns
FROM catalog_tables LEFT JOIN summed USING (hostname, tabschema, tabname)
