WITH totals AS (
  SELECT l_orderkey, sum(l_quantity) AS quantity FROM lineitem GROUP BY l_orderkey
), big AS (
  SELECT o_custkey FROM orders JOIN totals ON l_orderkey = o_orderkey WHERE quantity >= 150
), complete AS (
  SELECT 'order_totals' AS table_name, count(*) AS row_count FROM totals
  UNION ALL SELECT 'large_orders', count(*) FROM big
  UNION ALL SELECT 'large_customers', count(DISTINCT o_custkey) FROM big
)
SELECT 0 AS attempt, table_name, if(table_name = 'order_totals', row_count, 0) AS row_count,
       false AS succeeded, 2 AS failed_statement
FROM complete
UNION ALL SELECT 1, table_name, row_count, true, NULL FROM complete
