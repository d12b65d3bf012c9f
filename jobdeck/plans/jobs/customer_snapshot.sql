-- A merge copies the orders that no logged merge holds into a ledger, under an id of its own. It then reads the live
-- slot of the snapshot and fills the other, and only then adds a line to the log, which makes its orders count and its
-- slot live. So a failed merge changes nothing, a repeated one finds no new orders, and a late order counts once.
CREATE TABLE IF NOT EXISTS customer_snapshot (
  o_custkey BIGINT, c_name STRING, order_count BIGINT, total_spent DOUBLE,
  last_order STRUCT<o_orderdate: TIMESTAMP_NTZ, o_orderkey: BIGINT, o_orderstatus: STRING>, slot INT
) USING parquet PARTITIONED BY (slot) LOCATION 'customer_snapshot';

ALTER TABLE customer_snapshot ADD IF NOT EXISTS PARTITION (slot = 0) PARTITION (slot = 1);

CREATE TABLE IF NOT EXISTS customer_snapshot_orders (
  o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderstatus STRING,
  merge_id STRING
) USING parquet LOCATION 'customer_snapshot_orders';

CREATE TABLE IF NOT EXISTS customer_snapshot_log (version INT, slot INT, merge_id STRING)
USING parquet LOCATION 'customer_snapshot_log';

DECLARE this_merge STRING;
DECLARE live_version INT;
DECLARE live_slot INT;

SET VARIABLE (this_merge, live_version, live_slot) = (
  SELECT uuid(), coalesce(max(version), 0), coalesce(max_by(slot, version), 0) FROM customer_snapshot_log
);

SET hivevar:in_batch = (
  o_orderdate IS NULL
  OR o_orderdate >= TIMESTAMP_NTZ '${first_day}' AND o_orderdate < TIMESTAMP_NTZ '${last_day}' + INTERVAL 1 DAY
);

INSERT INTO customer_snapshot_orders
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, o_orderstatus, this_merge
FROM orders
LEFT ANTI JOIN (
  SELECT o_orderkey
  FROM customer_snapshot_orders
  WHERE ${in_batch} AND merge_id IN (SELECT merge_id FROM customer_snapshot_log)
) USING (o_orderkey)
WHERE ${in_batch} AND o_custkey IS NOT NULL;

INSERT OVERWRITE TABLE customer_snapshot PARTITION (slot)
SELECT o_custkey, c_name, order_count, total_spent, last_order, 1 - live_slot
FROM (
  SELECT o_custkey, sum(order_count) AS order_count, sum(total_spent) AS total_spent, max(last_order) AS last_order
  FROM (
    SELECT o_custkey, order_count, total_spent, last_order
    FROM customer_snapshot
    WHERE slot = live_slot
    UNION ALL
    SELECT o_custkey, 1, coalesce(o_totalprice, 0), struct(o_orderdate, o_orderkey, o_orderstatus)
    FROM customer_snapshot_orders
    WHERE merge_id = this_merge
  )
  GROUP BY o_custkey
)
LEFT JOIN customer ON c_custkey = o_custkey;

INSERT INTO customer_snapshot_log
SELECT live_version + 1, 1 - live_slot, this_merge;
