CREATE TABLE IF NOT EXISTS supplier_flags (
  l_suppkey BIGINT, line_count BIGINT, quantity DOUBLE, written_by STRING, flag STRING
) USING parquet PARTITIONED BY (flag) LOCATION 'supplier_flags';

CREATE TEMPORARY VIEW flagged_lines AS
SELECT l_suppkey, l_quantity FROM lineitem WHERE l_returnflag = '${flag}';

-- Inserts into a fixed partition share one work folder per table, which the first to finish removes. Writing the
-- partition's own folder lets any number of jobs load the table at once.
INSERT OVERWRITE DIRECTORY '${hiveconf:warehouse.dir}/supplier_flags/flag=${flag}' USING parquet
SELECT l_suppkey, count(*) AS line_count, sum(l_quantity) AS quantity, '${hiveconf:mapred.job.name}' AS written_by
FROM flagged_lines
GROUP BY l_suppkey;

ALTER TABLE supplier_flags ADD IF NOT EXISTS PARTITION (flag = '${flag}');
