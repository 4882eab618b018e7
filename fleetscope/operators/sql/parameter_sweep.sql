SELECT nation_param, price_param, o_orderkey, c_name, o_totalprice
FROM (SELECT n_nationkey AS nation_param, unnest([50000, 60000, 70000]) AS price_param FROM nation)
JOIN customer ON c_nationkey = nation_param
JOIN orders ON o_custkey = c_custkey AND o_totalprice > price_param
