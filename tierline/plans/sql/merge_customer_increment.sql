-- uses: judged_customers, judged_customers_before_cutoff
SELECT n.customer_id, coalesce(o.outcome, 'absent') AS previous_outcome, n.outcome,
       n.name, n.email, n.phone, n.city, n._ingested_at
FROM judged_customers n
LEFT JOIN judged_customers_before_cutoff o ON o.customer_id IS NOT DISTINCT FROM n.customer_id
