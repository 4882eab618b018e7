WITH states AS (
    SELECT
        server_name, instance_name, audit_runtime,
        [
            'process_audit_data', 'load_extracted_data', 'filter_staging_tabel',
            'stage_audit_data', 'ready'
        ] AS known,
        [replace(p.phase, ' ', '') FOR p IN phases IF p.phase IS NOT NULL] AS names,
        CASE
            WHEN coalesce(len(names), 0) = 0 THEN 'new'
            WHEN NOT list_has_all(known, names) THEN 'unknown'
            ELSE [phase FOR phase IN known IF list_contains(names, phase)][-1]
        END AS state
    FROM audit_runs
), well_formed AS (
    SELECT DISTINCT *
    FROM audit_records
    WHERE regexp_full_match(
        record_text,
        '"\d{4}-\d\d-\d\d-\d\d\.\d\d\.\d\d\.\d{6}",\d{1,18},("([^"]|"")*")?,(-?\d{1,9})?'
        || '(,("([^"]|"")*")?){5,6}'
    ) AND year(try_strptime(record_text[2:27], '%Y-%m-%d-%H.%M.%S.%f')) > 0
)
SELECT
    server_name, instance_name, audit_runtime, category_id,
    count(*) AS rows_before,
    count(*) FILTER (state <> 'ready') AS rows_removed,
    count(*) FILTER (state = 'ready') AS rows_left
FROM well_formed
JOIN states USING (server_name, instance_name, audit_runtime)
JOIN audit_categories USING (file_name)
GROUP BY ALL
