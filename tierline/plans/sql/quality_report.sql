-- uses: clean_customers, clean_orders
WITH c AS (
    SELECT 'bronze' AS layer, customer_id, email FROM customers_raw
    UNION ALL
    SELECT 'silver', customer_id, email FROM clean_customers
), o AS (
    SELECT 'bronze' AS layer, customer_id, amount FROM orders_raw
    UNION ALL
    SELECT 'silver', customer_id, amount FROM clean_orders
), failures AS (
    SELECT layer, 'email_not_null' AS check_name FROM c WHERE email IS NULL
    UNION ALL
    SELECT layer, 'customer_id_unique' FROM c GROUP BY layer, customer_id HAVING count(*) > 1
    UNION ALL
    SELECT layer, 'amount_positive' FROM o WHERE amount <= 0
    UNION ALL
    SELECT layer, 'order_customer_exists' FROM o ANTI JOIN c USING (layer, customer_id)
), checks AS (
    SELECT unnest(['bronze', 'silver']) AS layer, *
    FROM (VALUES ('email_not_null', 'customers'), ('customer_id_unique', 'customers'),
                 ('amount_positive', 'orders'), ('order_customer_exists', 'orders')
         ) standard(check_name, entity)
)
SELECT layer, check_name, entity, count(failures.layer) AS failed_records,
       if(count(failures.layer) = 0, 'PASS', 'FAIL') AS status, 'critical' AS severity
FROM checks LEFT JOIN failures USING (layer, check_name)
GROUP BY layer, check_name, entity
