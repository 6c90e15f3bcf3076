SELECT 'bronze.customers_raw' AS table_name, count(*) AS row_count, min(customer_id) AS min_id,
       max(customer_id) AS max_id,
       3 * count(*) - count(email) - count(phone) - count(city) AS null_values,
       least(count(*), 1) AS stamp_count, max('azure_sql') AS source_system
FROM shop_customers
UNION ALL
SELECT 'bronze.orders_raw', count(*), min(order_id), max(order_id), 0, least(count(*), 1),
       max('azure_sql')
FROM shop_orders
