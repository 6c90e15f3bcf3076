-- uses: judged_customers, judged_orders, standard_customer_versions, standard_order_versions
WITH expected AS (
    SELECT 'customers' AS entity,
           unnest(['valid', 'email_null', 'email_invalid_format', 'customer_id_null', 'superseded'])
               AS outcome
    UNION ALL
    SELECT 'orders',
           unnest(['valid', 'amount_not_positive', 'quantity_not_positive', 'customer_id_not_found',
                   'superseded'])
), landed AS (
    SELECT 'orders' AS entity, outcome, amount FROM judged_orders
    UNION ALL
    SELECT 'orders', 'superseded', amount FROM standard_order_versions
    QUALIFY age > min(age) OVER (PARTITION BY order_id)
    UNION ALL
    SELECT 'customers', outcome, NULL FROM judged_customers
    UNION ALL
    SELECT 'customers', 'superseded', NULL FROM standard_customer_versions
    QUALIFY age > min(age) OVER (PARTITION BY customer_id)
)
SELECT entity, outcome, count(landed.outcome) AS row_count,
       if(entity = 'orders', coalesce(sum(amount), 0), NULL) AS amount
FROM expected LEFT JOIN landed USING (entity, outcome)
GROUP BY entity, outcome
