SELECT flag, l_suppkey, count(*) AS line_count, sum(l_quantity) AS quantity, written_by
FROM lineitem
JOIN (VALUES ('A', 'azk_sales_daily_41.0'), ('N', 'azk_sales_daily_42.1'), ('R', 'azk_audit_null_43.0'))
  AS jobs (flag, written_by) ON flag = l_returnflag
GROUP BY ALL
