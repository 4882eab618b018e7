SELECT
    hostname, tabschema, tabname, s.dbpartitionnum,
    (s.data_object_p_size + s.col_object_p_size + s.index_object_p_size) // 1024
        AS physical_size_mb,
    s.reclaimable_space, pctpagessaved,
    ((10000 // nullif(100 - pctpagessaved, 0)) * 0.01)::DECIMAL(31, 2) AS compression_ratio
FROM (SELECT *, unnest(if(len(sizes) > 0, sizes, [NULL])) AS s FROM catalog_tables)
