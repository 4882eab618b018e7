SELECT
    hostname, tabschema, tabname, column_no::INTEGER AS column_no,
    left(c.colname, 20) AS colname, c.pctencoded, c.colcard
FROM (SELECT *, generate_subscripts(cols, 1) AS column_no, unnest(cols) AS c FROM catalog_tables)
