SELECT o_orderkey, o_custkey, l_linenumber, l_shipdate, l_partkey, l_suppkey
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
QUALIFY row_number() OVER (
    PARTITION BY o_orderkey
    ORDER BY
        l_linenumber NULLS LAST, l_shipdate NULLS LAST, l_partkey NULLS LAST, l_suppkey NULLS LAST
) = 1
