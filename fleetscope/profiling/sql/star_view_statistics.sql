WITH star AS (
    SELECT p_brand, p_type, p_size, s_nationkey
    FROM lineitem JOIN part ON p_partkey = l_partkey JOIN supplier ON s_suppkey = l_suppkey
), counted AS (
    SELECT 'p_brand' AS subject, NULL::INTEGER AS number, p_brand AS text, count(*) AS n
    FROM star GROUP BY p_brand
    UNION ALL
    SELECT 'p_type', NULL, p_type, count(*) FROM star GROUP BY p_type
    UNION ALL
    SELECT 'p_size', p_size, p_size::VARCHAR, count(*) FROM star GROUP BY p_size
    UNION ALL
    SELECT 's_nationkey', s_nationkey, s_nationkey::VARCHAR, count(*) FROM star GROUP BY s_nationkey
    UNION ALL
    SELECT unnest(['p_brand', 'p_type', 'p_size', 's_nationkey']), NULL, NULL, 0
), placed AS (
    SELECT
        *,
        row_number() OVER (col ORDER BY n DESC, number, text) AS by_count,
        sum(n) OVER (col ORDER BY number, text) AS upto,
        sum(n) OVER col AS size
    FROM counted
    WHERE text IS NOT NULL
    WINDOW col AS (PARTITION BY subject)
), figures (subject, statistic, seqno, col_value, amount) AS (
    SELECT subject, 'card', 0, NULL::VARCHAR, sum(n) FROM counted GROUP BY subject
    UNION ALL
    SELECT subject, 'numnulls', 0, NULL, sum(if(text IS NULL, n, 0)) FROM counted GROUP BY subject
    UNION ALL
    SELECT subject, 'colcard', 0, NULL, count(text) FROM counted GROUP BY subject
    UNION ALL
    SELECT 's_nationkey,p_type', 'colcard', 0, NULL, count(DISTINCT (s_nationkey, p_type)) FROM star
    UNION ALL
    SELECT subject, 'frequent', by_count, text, n FROM placed WHERE by_count <= 10
    UNION ALL
    SELECT subject, 'quantile', step, text, upto
    FROM (SELECT *, unnest(range(1, 21)) AS step FROM placed)
    WHERE (step * size + 19) // 20 BETWEEN upto - n + 1 AND upto
)
SELECT subject, statistic, seqno::INTEGER AS seqno, col_value, amount::BIGINT AS amount
FROM figures
