-- uses: standard_customer_versions, standard_order_versions
-- Cleanses everything again for each day.
WITH c AS (SELECT *, timezone('UTC', _ingested_at)::DATE AS day FROM standard_customer_versions),
o AS (SELECT *, timezone('UTC', _ingested_at)::DATE AS day FROM standard_order_versions),
days AS (SELECT day AS as_of_date FROM c UNION SELECT day FROM o),
customers_then AS (
    SELECT as_of_date, customer_id, count(*) AS landed, arg_min(outcome, age) = 'valid' AS valid
    FROM days JOIN c ON day <= as_of_date
    GROUP BY as_of_date, customer_id
), orders_then AS (
    SELECT as_of_date, count(*) AS landed, arg_min(flaw IS NULL, age) AS sound,
           arg_min_null(customer_id, age) AS customer_id
    FROM days JOIN o ON day <= as_of_date
    GROUP BY as_of_date, order_id
), records AS (
    SELECT as_of_date, true AS is_customer, landed, valid FROM customers_then
    UNION ALL
    SELECT as_of_date, false, orders_then.landed, sound AND coalesce(valid, false)
    FROM orders_then LEFT JOIN customers_then USING (as_of_date, customer_id)
)
SELECT as_of_date,
       sum(if(is_customer, landed, 0))::BIGINT AS raw_customers,
       sum(if(is_customer, 0, landed))::BIGINT AS raw_orders,
       count(*) FILTER (is_customer AND valid) AS valid_customers,
       count(*) FILTER (is_customer AND NOT valid) AS quarantined_customers,
       count(*) FILTER (NOT is_customer AND valid) AS valid_orders,
       count(*) FILTER (NOT is_customer AND NOT valid) AS quarantined_orders
FROM records
GROUP BY as_of_date
