-- A line has four fields separated by U+0001, and \N stands for null.
CREATE OR REPLACE TEMPORARY VIEW order_lines (line STRING) USING text OPTIONS (path '${source_dir}');

CREATE OR REPLACE TEMPORARY VIEW checked_orders AS
SELECT *,
       CASE WHEN size(fields) <> 4 THEN 'wrong_field_count'
            WHEN o_orderkey IS NULL AND fields[0] <> '\\N'
              OR o_custkey IS NULL AND fields[1] <> '\\N'
              OR o_totalprice IS NULL AND fields[2] <> '\\N'
              OR order_date IS NULL AND fields[3] <> '\\N' THEN 'bad_value' END AS reason
FROM (
  SELECT line, fields,
         try_cast(fields[0] AS BIGINT) AS o_orderkey,
         try_cast(fields[1] AS BIGINT) AS o_custkey,
         try_cast(fields[2] AS DOUBLE) AS o_totalprice,
         try_cast(regexp_extract(fields[3], '^\\d{4}-\\d\\d-\\d\\d$', 0) AS DATE) AS order_date
  FROM (SELECT line, split(line, '\u0001') AS fields FROM order_lines)
);

CREATE TABLE IF NOT EXISTS loaded_orders (
  o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, order_date DATE, order_year INT
) USING parquet PARTITIONED BY (order_year) LOCATION 'loaded_orders';

CREATE TABLE IF NOT EXISTS quarantined_order_lines (o_orderkey BIGINT, line STRING, reason STRING)
USING parquet LOCATION 'quarantined_order_lines';

INSERT OVERWRITE TABLE loaded_orders PARTITION (order_year)
SELECT /*+ REBALANCE(order_year) */ o_orderkey, o_custkey, o_totalprice, order_date, year(order_date) AS order_year
FROM checked_orders
WHERE reason IS NULL;

INSERT OVERWRITE TABLE quarantined_order_lines
SELECT o_orderkey, line, reason FROM checked_orders WHERE reason IS NOT NULL;
