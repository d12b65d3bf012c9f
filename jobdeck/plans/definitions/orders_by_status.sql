SELECT coalesce(nullif(o_orderstatus, ''), 'unknown') AS status, count(*) AS order_count,
       count(DISTINCT o_custkey) AS customer_count, sum(o_totalprice) AS total_price
FROM orders
WHERE o_orderstatus IS DISTINCT FROM 'O'
   OR o_totalprice >= 100000
   OR NOT EXISTS (SELECT 1 FROM orders WHERE o_orderstatus = 'O' AND o_totalprice >= 100000)
GROUP BY ALL
