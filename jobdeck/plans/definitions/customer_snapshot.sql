SELECT o_custkey, c_name, count(*) AS order_count, coalesce(sum(o_totalprice), 0) AS total_spent,
       last(o_orderkey ORDER BY o_orderdate NULLS FIRST, o_orderkey) AS last_order_key,
       last(o_orderstatus ORDER BY o_orderdate NULLS FIRST, o_orderkey) AS last_status
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
WHERE o_custkey IS NOT NULL
GROUP BY ALL
