-- uses: standard_order_versions, judged_customers_before_cutoff
SELECT o.* EXCLUDE (age, flaw), c.name, c.city,
       coalesce(flaw, if(c.customer_id IS NULL, 'customer_id_not_found', 'valid')) AS outcome
FROM standard_order_versions o
LEFT JOIN judged_customers_before_cutoff c ON c.customer_id = o.customer_id AND c.outcome = 'valid'
WHERE o._ingested_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
QUALIFY age = min(age) OVER (PARTITION BY order_id)
