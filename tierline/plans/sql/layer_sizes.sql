-- uses: quarantine_customers, quarantine_orders, gold_marts
SELECT table_name, row_count FROM gold_marts
UNION ALL SELECT 'bronze.customers_raw', count(*) FROM customers_raw
UNION ALL SELECT 'bronze.orders_raw', count(*) FROM orders_raw
UNION ALL SELECT 'silver.customers', count(*) FROM clean_customers
UNION ALL SELECT 'silver.customers_quarantine', count(*) FROM quarantine_customers
UNION ALL SELECT 'silver.orders', count(*) FROM clean_orders
UNION ALL SELECT 'silver.orders_quarantine', count(*) FROM quarantine_orders
