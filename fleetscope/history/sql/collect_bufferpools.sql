WITH listed AS (
    SELECT hostname, ts, member, unnest(bufferpools, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, bufferpools FROM db_samples)
), summed AS (
    SELECT
        *,
        pool_data_l_reads::HUGEINT + pool_index_l_reads + pool_temp_data_l_reads
            + pool_temp_index_l_reads AS logical,
        pool_data_p_reads::HUGEINT + pool_index_p_reads AS permanent,
        permanent + pool_temp_data_p_reads + pool_temp_index_p_reads AS physical,
        pool_async_data_reads::HUGEINT + pool_async_index_reads AS prefetched
    FROM listed
)
SELECT
    left(bp_name, 20) AS bp_name,
    bp_cur_buffsz, pool_data_l_reads, pool_index_l_reads, pool_temp_data_l_reads,
    pool_temp_index_l_reads, pool_data_p_reads, pool_index_p_reads, pool_temp_data_p_reads,
    pool_temp_index_p_reads, pool_async_data_reads, pool_async_index_reads, pages_from_block_ios,
    block_ios, pages_from_vectored_ios, vectored_ios, pool_lsn_gap_clns, pool_drty_pg_steal_clns,
    pool_drty_pg_thrsh_clns,
    pages_from_block_ios // (block_ios + 1) AS block_efficiency,
    ((10000 * (logical - physical) // nullif(logical, 0)) * 0.01)::DECIMAL(31, 2) AS hit_ratio,
    (100 - 100 * prefetched // (permanent + 1))::DECIMAL(31, 2) AS sync_read_perc,
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM summed
