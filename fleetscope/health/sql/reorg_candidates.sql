WITH rated AS (
    SELECT DISTINCT *, (100 * overflow_accesses::HUGEINT // (rows_read::HUGEINT + 1))::BIGINT AS pct
    FROM table_samples
)
SELECT
    hostname, ts, member,
    row_number() OVER (
        PARTITION BY hostname, ts, member
        ORDER BY pct DESC NULLS LAST, tabschema, tabname, data_partition_id NULLS LAST
    )::INTEGER AS place,
    left(tabschema, 20) AS tabschema, left(tabname, 30) AS tabname, data_partition_id,
    pct AS overflow_pct, pct > 3 AS needs_reorg
FROM rated
QUALIFY place <= 20
