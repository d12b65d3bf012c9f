SELECT 1 AS position, true AS succeeded,
       concat(c_custkey, chr(9), count(o_orderkey), chr(9), CAST(max(o_orderdate) AS DATE)) AS line
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey
UNION ALL
SELECT 2, false, NULL
UNION ALL
SELECT 3, true, concat(cohort, chr(9), order_year, chr(9), count(DISTINCT o_custkey))
FROM (
  SELECT o_custkey, year(o_orderdate) AS order_year, min(year(o_orderdate)) OVER (PARTITION BY o_custkey) AS cohort
  FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
GROUP BY cohort, order_year
