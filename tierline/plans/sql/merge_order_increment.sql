-- uses: judged_orders, judged_orders_before_cutoff
SELECT n.order_id, coalesce(o.outcome, 'absent') AS previous_outcome, n.outcome,
       n._ingested_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AS in_increment, n.customer_id, n.amount
FROM judged_orders n
LEFT JOIN judged_orders_before_cutoff o ON o.order_id IS NOT DISTINCT FROM n.order_id
WHERE in_increment OR previous_outcome != n.outcome
