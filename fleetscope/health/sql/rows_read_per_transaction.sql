WITH matched AS (
    SELECT DISTINCT
        hostname, ts, member, t.tabschema, t.tabname, t.data_partition_id, t.rows_read,
        d.total_app_commits + d.total_app_rollbacks AS transactions
    FROM table_samples t JOIN db_samples d USING (hostname, ts, member)
)
SELECT
    hostname, ts, member,
    row_number() OVER (
        PARTITION BY hostname, ts, member
        ORDER BY rows_read DESC NULLS LAST, tabschema, tabname, data_partition_id NULLS LAST
    )::INTEGER AS place,
    left(tabschema, 20) AS tabschema, left(tabname, 30) AS tabname, data_partition_id,
    rows_read, transactions, rows_read // (transactions + 1) AS rows_per_transaction
FROM matched
QUALIFY place <= 15
