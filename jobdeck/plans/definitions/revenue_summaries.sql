SELECT target, group_key, count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM (
  SELECT 'by_supplier' AS target, l_suppkey AS group_key, * FROM lineitem
  UNION ALL SELECT 'by_month', year(l_shipdate) * 100 + month(l_shipdate), * FROM lineitem
  UNION ALL SELECT 'returns_by_part', l_partkey, * FROM lineitem WHERE l_returnflag = 'R'
)
GROUP BY ALL
