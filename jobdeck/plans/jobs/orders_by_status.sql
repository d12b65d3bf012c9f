CREATE OR REPLACE TEMPORARY VIEW staged_orders AS
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, o_orderpriority,
       coalesce(nullif(o_orderstatus, ''), 'unknown') AS status
FROM orders;

CREATE OR REPLACE TABLE orders_by_status
USING parquet PARTITIONED BY (status) LOCATION 'orders_by_status'
AS SELECT * FROM staged_orders;

-- Only the partition that gets rows is replaced; the others stay.
INSERT OVERWRITE TABLE orders_by_status PARTITION (status)
SELECT * FROM staged_orders WHERE status = 'O' AND o_totalprice >= ${hivevar:floor};

SELECT status,
       count(*) AS order_count,
       count(DISTINCT o_custkey) AS customer_count,
       sum(o_totalprice) AS total_price
FROM orders_by_status
GROUP BY status;
