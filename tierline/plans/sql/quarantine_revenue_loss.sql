-- uses: quarantine_orders, quarantine_customers
SELECT customer_id,
       if(customer_id IS NULL, 'no_customer_id', coalesce(c._quarantine_reason, 'customer_missing'))
           AS cause,
       count(*) AS blocked_orders, sum(amount) AS blocked_revenue, max(order_date) AS last_order_date
FROM quarantine_orders o LEFT JOIN quarantine_customers c USING (customer_id)
WHERE o._quarantine_reason = 'customer_id_not_found'
GROUP BY ALL
