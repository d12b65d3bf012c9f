WITH lines AS (SELECT * FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey)
SELECT *, violations = 0 AS passed
FROM (
  SELECT 'order_without_customer' AS check_name, count(*) AS checked_rows, count(*) - count(c_custkey) AS violations
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey
  UNION ALL SELECT 'line_without_order', count(*), count(*) - count(o_orderkey) FROM lines
  UNION ALL SELECT 'repeated_line_number', count(*), count(*) - count(DISTINCT [l_orderkey, l_linenumber]) FROM lines
  UNION ALL SELECT 'shipped_before_order', count(*), count(*) FILTER (l_shipdate < o_orderdate) FROM lines
  UNION ALL SELECT 'bad_discount', count(*), count(*) - count(*) FILTER (l_discount BETWEEN 0 AND 1) FROM lines
)
