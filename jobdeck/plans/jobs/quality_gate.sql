CREATE TABLE IF NOT EXISTS check_results (check_name STRING, checked_rows BIGINT, violations BIGINT, passed BOOLEAN)
USING parquet LOCATION 'check_results';

-- Rows are counted per key before any join, so that a very large order or customer is one row there.
WITH shipments AS (
  SELECT l_orderkey, l_shipdate,
         count(*) AS lines,
         count_if(l_discount IS NULL OR l_discount NOT BETWEEN 0 AND 1) AS bad_discounts
  FROM lineitem
  GROUP BY l_orderkey, l_shipdate
), line_numbers AS (
  SELECT count(*) AS lines FROM lineitem GROUP BY l_orderkey, l_linenumber
), buyers AS (
  SELECT o_custkey, count(*) AS placed FROM orders GROUP BY o_custkey
), checks (check_name, checked_rows, violations) AS (
  SELECT 'order_without_customer', sum(placed), sum(placed) FILTER (WHERE c_custkey IS NULL)
  FROM buyers LEFT JOIN customer ON c_custkey = o_custkey
  UNION ALL
  SELECT 'repeated_line_number', sum(lines), sum(lines - 1) FROM line_numbers
  UNION ALL
  SELECT stack(3, 'line_without_order', lines, orphans, 'shipped_before_order', lines, early,
                  'bad_discount', lines, bad_discounts)
  FROM (
    SELECT sum(lines) AS lines,
           sum(lines) FILTER (WHERE o_orderkey IS NULL) AS orphans,
           sum(lines) FILTER (WHERE l_shipdate < o_orderdate) AS early,
           sum(bad_discounts) AS bad_discounts
    FROM shipments LEFT JOIN orders ON o_orderkey = l_orderkey
  )
)
INSERT OVERWRITE TABLE check_results
SELECT check_name, coalesce(checked_rows, 0), coalesce(violations, 0), coalesce(violations, 0) = 0 FROM checks;

SELECT check_name, violations FROM check_results WHERE NOT passed;
