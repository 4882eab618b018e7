SELECT
    server_name, instance_name, audit_runtime, file_name,
    count(*) AS record_count,
    sum(coalesce(strlen(record_text), 0))::BIGINT AS content_bytes
FROM (SELECT DISTINCT * FROM audit_records)
SEMI JOIN audit_runs USING (server_name, instance_name, audit_runtime)
SEMI JOIN audit_categories USING (file_name)
WHERE audit_runtime > TIMESTAMP '2026-02-01' - INTERVAL 366 DAY
GROUP BY ALL
