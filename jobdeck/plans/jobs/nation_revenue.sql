-- Rows are summed per key before each join, so a very large order, customer or nation never gathers in one task.
WITH by_order AS (
  SELECT l_orderkey, count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM lineitem
  GROUP BY l_orderkey
), by_customer AS (
  SELECT o_custkey, year(o_orderdate) AS order_year, sum(line_count) AS line_count, sum(revenue) AS revenue
  FROM ${orders_table} JOIN by_order ON l_orderkey = o_orderkey
  WHERE o_orderdate >= TIMESTAMP_NTZ '${hivevar:start}'
    AND o_orderdate < TIMESTAMP_NTZ '${hivevar:end}'
  GROUP BY o_custkey, year(o_orderdate)
), by_nation AS (
  SELECT c_nationkey, order_year, sum(line_count) AS line_count, sum(revenue) AS revenue
  FROM by_customer JOIN customer ON c_custkey = o_custkey
  GROUP BY c_nationkey, order_year
)
SELECT n_name, order_year, sum(line_count) AS line_count, sum(revenue) AS revenue
FROM by_nation JOIN nation ON n_nationkey = c_nationkey
GROUP BY n_name, order_year;
