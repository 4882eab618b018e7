WITH latest AS (
    SELECT DISTINCT * FROM table_samples QUALIFY ts = max(ts) OVER (PARTITION BY hostname)
), baseline AS (
    SELECT DISTINCT * FROM table_samples WHERE ts < TIMESTAMP '2025-02-01'
    QUALIFY ts = max(ts) OVER (PARTITION BY hostname)
), reads AS (
    SELECT
        c.hostname, c.tabschema, c.tabname,
        sum(if(p.rows_read <= c.rows_read, c.rows_read - p.rows_read, c.rows_read)) AS amount
    FROM latest c
    LEFT JOIN baseline p ON p.hostname = c.hostname AND p.member = c.member
        AND p.tabschema = c.tabschema AND p.tabname = c.tabname
        AND p.data_partition_id IS NOT DISTINCT FROM c.data_partition_id
    GROUP BY ALL
)
SELECT
    hostname, tabschema, tabname,
    row_number() OVER (
        PARTITION BY hostname ORDER BY amount DESC NULLS LAST, tabschema, tabname
    )::INTEGER AS place,
    amount::DECIMAL(38, 0) AS rows_read,
    card,
    CASE WHEN card > 0 THEN amount::DOUBLE / card END AS reads_per_stored_row
FROM reads LEFT JOIN catalog_tables USING (hostname, tabschema, tabname)
QUALIFY place <= 15
