SELECT n_name, ship_month,
       CAST(row_number() OVER (PARTITION BY n_name, ship_month ORDER BY quantity DESC, s_suppkey) AS INT) AS place,
       s_suppkey, quantity
FROM (
  SELECT l_suppkey, CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month, sum(l_quantity) AS quantity
  FROM lineitem
  WHERE l_shipdate IS NOT NULL AND l_quantity IS NOT NULL
  GROUP BY ALL
)
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
QUALIFY place <= 3
