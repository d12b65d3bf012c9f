CREATE TABLE IF NOT EXISTS order_totals (l_orderkey BIGINT, quantity DOUBLE)
USING parquet LOCATION 'order_totals';

CREATE TABLE IF NOT EXISTS large_orders (o_orderkey BIGINT, o_custkey BIGINT, quantity DOUBLE)
USING parquet LOCATION 'large_orders';

CREATE TABLE IF NOT EXISTS large_customers (o_custkey BIGINT)
USING parquet LOCATION 'large_customers';

INSERT OVERWRITE TABLE order_totals SELECT NULL, NULL WHERE false;
INSERT OVERWRITE TABLE large_orders SELECT NULL, NULL, NULL WHERE false;
INSERT OVERWRITE TABLE large_customers SELECT NULL WHERE false;
