-- uses: quarantine_customers, quarantine_orders
SELECT 'customers_quarantine' AS source, count(*) AS failed_records FROM quarantine_customers
UNION ALL
SELECT 'orders_quarantine', count(*) FROM quarantine_orders
