WITH customer_counts AS (
    SELECT 'customers' AS entity,
           count(*) - count(COLUMNS('^(customer_id|name|created_at)$')) AS "\1 not_null",
           count(*) FILTER (length(name) > 200) AS "name max_length",
           count(*) FILTER (length(email) > 255) AS "email max_length",
           count(*) FILTER (length(phone) > 30) AS "phone max_length",
           count(*) FILTER (length(city) > 120) AS "city max_length"
    FROM customers_raw
), order_counts AS (
    SELECT 'orders' AS entity,
           count(*) - count(COLUMNS('^([a-z].*)$')) AS "\1 not_null",
           count(*) FILTER (length(product_name) > 200) AS "product_name max_length",
           count(*) FILTER (quantity <= 0) AS "quantity positive",
           count(*) FILTER (amount <= 0) AS "amount positive"
    FROM orders_raw
), counts AS (
    FROM customer_counts UNPIVOT (failed_records FOR test IN (* EXCLUDE (entity)))
    UNION ALL
    FROM order_counts UNPIVOT (failed_records FOR test IN (* EXCLUDE (entity)))
)
SELECT entity, split(test, ' ')[1] AS column_name, split(test, ' ')[2] AS rule, failed_records,
       if(failed_records = 0, 'PASS', 'FAIL') AS status
FROM counts
