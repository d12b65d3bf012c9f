SELECT 'order_totals' AS table_name, count(*) AS row_count FROM order_totals
UNION ALL SELECT 'large_orders', count(*) FROM large_orders
UNION ALL SELECT 'large_customers', count(*) FROM large_customers;
