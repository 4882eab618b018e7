WITH kept AS (
    SELECT DISTINCT
        server_name, instance_name, audit_runtime, file_name, file_offset,
        coalesce(record_text, '') AS text,
        regexp_extract_all(dbms_version, '[^ ]+') AS words
    FROM audit_records
    JOIN audit_runs USING (server_name, instance_name, audit_runtime)
    JOIN audit_categories USING (file_name)
    WHERE list_bool_or([
        regexp_matches(coalesce(record_text, ''), pattern)
        FOR pattern IN [regexp_replace(f.pattern, '[+?(){}|$]', '\\\0', 'g') FOR f IN text_filters]
    ]) IS NOT TRUE
), numbered AS (
    SELECT
        *,
        CASE WHEN file_name IN ('context.del', 'execute.del') THEN row_number() OVER (
            PARTITION BY server_name, instance_name, audit_runtime, file_name ORDER BY file_offset
        ) END AS record_no
    FROM kept
)
SELECT
    server_name, instance_name, audit_runtime, file_name, file_offset, record_no,
    concat(
        '"' || record_no || '",',
        '"', server_name, '","', instance_name, '","","', words[1], '_', words[2], '","',
        strftime(audit_runtime, '%Y-%m-%d-%H.%M.%S'), '",', text
    ) AS enriched_text
FROM numbered
