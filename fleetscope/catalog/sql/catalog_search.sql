SELECT *
FROM (
    SELECT hostname, tabschema, tabname, 'table' AS entry_kind, tabname AS entry_name
    FROM catalog_tables
    UNION ALL
    SELECT hostname, tabschema, tabname, 'column', unnest(cols).colname FROM catalog_tables
    UNION ALL
    SELECT hostname, tabschema, tabname, 'index', unnest(indexes).indname FROM catalog_tables
)
WHERE entry_name LIKE '%AT_'
