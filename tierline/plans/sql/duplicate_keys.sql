WITH landed AS (
    SELECT 'customers' AS entity, customer_id AS record_id, _ingested_at,
           json_array(name, email, phone, city, created_at) AS content
    FROM customers_raw
    UNION ALL
    SELECT 'orders', order_id, _ingested_at,
           json_array(customer_id, product_name, quantity, amount, order_date, created_at)
    FROM orders_raw
)
SELECT entity, record_id, count(*) AS row_count, count(DISTINCT content) AS version_count, newest_at,
       count(DISTINCT content) FILTER (_ingested_at = newest_at) > 1 AS ambiguous
FROM (SELECT *, max(_ingested_at) OVER (PARTITION BY entity, record_id) AS newest_at FROM landed)
GROUP BY entity, record_id, newest_at
HAVING count(*) > 1
