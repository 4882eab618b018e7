WITH measured AS (
    SELECT
        hostname, member, hex(executable_id) AS executable_hex, query_cost_estimate,
        stmt_exec_time / num_exec_with_metrics AS actual_ms
    FROM (SELECT DISTINCT ON (hostname, member, executable_id) * FROM stmt_samples ORDER BY ts DESC)
    WHERE query_cost_estimate > 0 AND stmt_exec_time > 0 AND num_exec_with_metrics > 0
), fitted AS (
    SELECT
        *,
        exp(
            avg(ln(actual_ms)) OVER ()
            + (ln(query_cost_estimate) - avg(ln(query_cost_estimate)) OVER ()) * if(
                min(query_cost_estimate) OVER () = max(query_cost_estimate) OVER (),
                0,
                regr_slope(ln(actual_ms), ln(query_cost_estimate)) OVER ()
            )
        ) AS predicted_ms
    FROM measured
)
SELECT *, actual_ms / predicted_ms AS slowdown, slowdown > 5 AS underestimated
FROM fitted
