-- uses: standard_order_versions, clean_customers
SELECT o.* EXCLUDE (age, flaw),
       coalesce(flaw, if(c.customer_id IS NULL, 'customer_id_not_found', 'valid')) AS outcome
FROM standard_order_versions o
LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
QUALIFY age = min(age) OVER (PARTITION BY order_id)
