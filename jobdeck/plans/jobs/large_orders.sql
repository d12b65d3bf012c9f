-- Every statement overwrites its table, so a retry can start again from the top.
INSERT OVERWRITE TABLE order_totals
SELECT l_orderkey, sum(l_quantity) FROM lineitem GROUP BY l_orderkey;

INSERT OVERWRITE TABLE large_orders
SELECT o_orderkey, o_custkey, quantity
FROM ${orders_table} JOIN order_totals ON l_orderkey = o_orderkey
WHERE quantity >= ${min_quantity};

INSERT OVERWRITE TABLE large_customers
SELECT DISTINCT o_custkey FROM large_orders WHERE o_custkey IS NOT NULL;
