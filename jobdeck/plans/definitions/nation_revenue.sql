SELECT n_name, CAST(year(o_orderdate) AS INT) AS order_year, count(*) AS line_count,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
WHERE year(o_orderdate) IN (1996, 1997)
GROUP BY ALL
