WITH measured AS (
    SELECT DISTINCT ON (hostname, ts, member, tbsp_name) *
    FROM (
        SELECT
            hostname, ts, member,
            generate_subscripts(tablespaces, 1) AS position, unnest(tablespaces, recursive := true)
        FROM db_samples
    )
    WHERE tbsp_name IS NOT NULL AND tbsp_used_pages IS NOT NULL
    ORDER BY position
), timed AS (
    SELECT *, (epoch_us(ts) - epoch_us(max(ts) OVER space)) / 86400000000 AS day
    FROM measured
    WINDOW space AS (PARTITION BY hostname, member, tbsp_name)
)
SELECT
    hostname, member, tbsp_name,
    count(*) AS points,
    max(ts) AS last_ts,
    last(tbsp_free_pages ORDER BY ts) AS free_pages,
    regr_slope(tbsp_used_pages, day) AS pages_per_day,
    regr_intercept(tbsp_used_pages, day) + 30 * pages_per_day AS forecast_pages,
    CASE WHEN pages_per_day >= 0.001 THEN free_pages / pages_per_day END AS days_until_full
FROM timed
GROUP BY hostname, member, tbsp_name
HAVING points >= 2
