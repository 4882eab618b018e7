WITH pools AS (
    SELECT DISTINCT ON (hostname, ts, member, bp_name)
        hostname, ts, member, bp_name,
        pool_data_l_reads + pool_index_l_reads + pool_temp_data_l_reads + pool_temp_index_l_reads
            AS logical,
        pool_data_p_reads + pool_index_p_reads + pool_temp_data_p_reads + pool_temp_index_p_reads
            AS physical
    FROM (
        SELECT
            hostname, ts, member,
            generate_subscripts(bufferpools, 1) AS position, unnest(bufferpools, recursive := true)
        FROM db_samples
    )
    WHERE bp_name IS NOT NULL
    ORDER BY position
), paired AS (
    SELECT s AS c, lag(s) OVER (PARTITION BY hostname, member, bp_name ORDER BY ts) AS p
    FROM pools s
), increases AS (
    SELECT
        c.hostname, c.bp_name, c.ts::DATE AS dt,
        if(c.logical < p.logical, c.logical, c.logical - p.logical) AS logical,
        if(c.physical < p.physical, c.physical, c.physical - p.physical) AS physical
    FROM paired
    WHERE p.ts IS NOT NULL
)
SELECT
    hostname, bp_name, dt,
    coalesce(sum(logical) FILTER (physical IS NOT NULL), 0)::BIGINT AS logical_reads,
    coalesce(sum(physical) FILTER (logical IS NOT NULL), 0)::BIGINT AS physical_reads,
    (
        (10000 * (logical_reads::HUGEINT - physical_reads) // nullif(logical_reads, 0)) * 0.01
    )::DECIMAL(31, 2) AS hit_ratio
FROM increases
GROUP BY hostname, bp_name, dt
