CREATE TABLE IF NOT EXISTS by_supplier (group_key BIGINT, line_count BIGINT, revenue DOUBLE)
USING parquet LOCATION 'by_supplier';

CREATE TABLE IF NOT EXISTS by_month (group_key BIGINT, line_count BIGINT, revenue DOUBLE)
USING parquet LOCATION 'by_month';

CREATE TABLE IF NOT EXISTS returns_by_part (group_key BIGINT, line_count BIGINT, revenue DOUBLE)
USING parquet LOCATION 'returns_by_part';

FROM (
  SELECT l_suppkey, l_partkey, l_returnflag,
         year(l_shipdate) * 100 + month(l_shipdate) AS ship_month,
         l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem
) lines
INSERT OVERWRITE TABLE by_supplier
  SELECT l_suppkey, count(*), sum(revenue) GROUP BY l_suppkey
INSERT OVERWRITE TABLE by_month
  SELECT ship_month, count(*), sum(revenue) GROUP BY ship_month
INSERT OVERWRITE TABLE returns_by_part
  SELECT l_partkey, count(*), sum(revenue) WHERE l_returnflag = 'R' GROUP BY l_partkey;

SELECT 'by_supplier' AS target, * FROM by_supplier
UNION ALL SELECT 'by_month', * FROM by_month
UNION ALL SELECT 'returns_by_part', * FROM returns_by_part;
