SELECT
    hostname, tabschema, tabname, i.indschema, left(i.indname, 20) AS indname,
    avgrowsize, i.avgleafkeysize,
    CASE
        WHEN tabtype = 'T' AND avgrowsize > 0
            THEN (100000 * i.avgleafkeysize::HUGEINT // avgrowsize) * 0.001
    END::DECIMAL(31, 3) AS pct_of_row_size,
    (trunc(i.clusterfactor::VARCHAR::DECIMAL(30, 22) * 10000) * 0.01)::DECIMAL(31, 2) AS cluster_pct
FROM (SELECT *, unnest(indexes) AS i FROM catalog_tables)
