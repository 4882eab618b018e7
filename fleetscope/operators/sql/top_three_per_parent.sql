SELECT
    c_custkey,
    row_number() OVER (
        PARTITION BY c_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey
    )::INTEGER AS place,
    c_name, o_orderkey, o_totalprice
FROM customer JOIN orders ON o_custkey = c_custkey
QUALIFY place <= 3
