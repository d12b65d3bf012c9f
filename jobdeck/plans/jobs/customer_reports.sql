SELECT c_custkey, coalesce(order_count, 0) AS order_count, last_order_day
FROM customer
LEFT JOIN (
  SELECT o_custkey, count(*) AS order_count, CAST(max(o_orderdate) AS DATE) AS last_order_day
  FROM orders
  GROUP BY o_custkey
) ON o_custkey = c_custkey;

SELECT * FROM refunds_not_loaded;

SELECT cohort, order_year, count(*) AS customer_count
FROM (
  SELECT min(year(o_orderdate)) AS cohort, collect_set(year(o_orderdate)) AS order_years
  FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
  GROUP BY o_custkey
)
LATERAL VIEW explode(order_years) AS order_year
GROUP BY cohort, order_year;
