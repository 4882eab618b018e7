WITH singles AS (
    SELECT
        count(DISTINCT [hostname])::HUGEINT AS hosts,
        count(DISTINCT [member]) AS members,
        count(DISTINCT [ts]) AS times,
        count(DISTINCT [tabschema]) AS schemas,
        count(DISTINCT [tabname]) AS names,
        count(DISTINCT [data_partition_id]) AS partitions,
        count(DISTINCT [tbsp_id]) * count(DISTINCT [index_tbsp_id]) AS spaces,
        [
            ('tabschema,tabname', count(DISTINCT (tabschema, tabname)), schemas * names),
            ('hostname,member', count(DISTINCT (hostname, member)), hosts * members),
            ('hostname,ts', count(DISTINCT (hostname, ts)), hosts * times),
            ('tbsp_id,index_tbsp_id', count(DISTINCT (tbsp_id, index_tbsp_id)), spaces),
            (
                'hostname,tabschema,tabname,data_partition_id',
                count(DISTINCT (hostname, tabschema, tabname, data_partition_id)),
                hosts * schemas * names * partitions
            )
        ] AS figures
    FROM table_samples
)
SELECT
    g[1] AS column_group,
    g[2] AS group_card,
    g[3]::DECIMAL(38, 0) AS independent_card,
    g[3]::DOUBLE / nullif(g[2], 0) AS correlation_factor
FROM (SELECT unnest(figures) AS g FROM singles)
