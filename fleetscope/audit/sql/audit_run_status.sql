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
), instances AS (
    SELECT server_name, instance_name FROM audit_runs
    UNION
    SELECT server_name, instance_name FROM audit_records
), latest AS (
    SELECT
        server_name, instance_name,
        coalesce(arg_max(state, audit_runtime) FILTER (state <> 'new'), 'ready') AS phase,
        max(audit_runtime) FILTER (state <> 'new') AS audit_runtime,
        count(*) FILTER (state <> 'ready') AS unfinished_runs
    FROM instances LEFT JOIN states USING (server_name, instance_name)
    GROUP BY ALL
)
SELECT
    server_name, instance_name, phase, audit_runtime,
    CASE phase
        WHEN 'ready' THEN 'process_audit_data'
        WHEN 'process_audit_data' THEN 'load_extracted_data'
        WHEN 'load_extracted_data' THEN 'filter_staging_tabel'
        WHEN 'filter_staging_tabel' THEN 'stage_audit_data'
    END AS next_phase,
    phase IN ('stage_audit_data', 'unknown') AS manual_repair,
    CASE phase
        WHEN 'process_audit_data' THEN 'landing'
        WHEN 'filter_staging_tabel' THEN 'staged'
    END AS clear_layer,
    unfinished_runs
FROM latest
