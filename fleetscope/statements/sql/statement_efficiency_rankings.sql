WITH rated AS (
    SELECT DISTINCT
        *,
        if(rows_returned <> 0, rows_read // rows_returned, 0) AS read_efficiency,
        if(
            total_act_time <> 0,
            100 * (total_act_time::HUGEINT - total_act_wait_time) // total_act_time,
            100
        )::BIGINT AS velocity
    FROM stmt_samples
), scored AS (
    SELECT *, 'fewest_reads' AS ranking, read_efficiency AS score FROM rated
    UNION ALL
    SELECT *, 'most_reads', -read_efficiency FROM rated
    UNION ALL
    SELECT *, 'lowest_velocity', velocity FROM rated
)
SELECT
    hostname, ts, ranking,
    row_number() OVER (
        PARTITION BY hostname, ts, ranking ORDER BY score NULLS LAST, executable_id, member
    )::INTEGER AS place,
    member, hex(executable_id) AS executable_hex, read_efficiency, velocity,
    rows_read, rows_returned, total_act_time, total_act_wait_time, stmt_text
FROM scored
QUALIFY place <= 10
